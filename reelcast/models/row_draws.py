"""Per-tree row sampling on packed blocks, exactly matching the SQL implementation in ``BoosterBatch``."""

import numpy as np

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def row_sample_mask(
    keys: np.ndarray, seed: int, round_num: int, share: float
) -> np.ndarray:
    """Which films round ``number`` draws, given ``xxhash64(id)``: XXH64 of a short text, seeded by each key."""
    payload = f"{seed}:{round_num}".encode()
    state = keys.view(np.uint64) + (_P5 + len(payload))
    while payload:
        size = next(size for size in (8, 4, 1) if size <= len(payload))
        word, payload = (
            np.array([int.from_bytes(payload[:size], "little")], np.uint64),
            payload[size:],
        )
        if size == 8:
            state = (
                _rotate_left(state ^ _rotate_left(word * _P2, 31) * _P1, 27) * _P1 + _P4
            )
        elif size == 4:
            state = _rotate_left(state ^ word * _P1, 23) * _P2 + _P3
        else:
            state = _rotate_left(state ^ word * _P5, 11) * _P1
    for shift, factor in ((33, _P2), (29, _P3), (32, 1)):
        state = (state ^ state >> shift) * factor
    return state.view(np.int64) % 1_000_000 / 1e6 < share


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 64 - bits
