"""Pure-Python reference implementations of the corpus operators, checking all pairs and windows by brute force."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

Texts = Mapping[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WHITESPACE = " \t\n\v\f\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return (
        [tuple(items[start : start + width]) for start in range(len(items) - width + 1)]
        if width
        else []
    )


def positions_to_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    positions = set(positions)
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def remove_duplicate_lines(
    texts: Texts, width: int = 3
) -> dict[int, tuple[str | None, int]]:
    """Return the deduplicated text and the number of removed lines for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank = [i for i, line in enumerate(lines) if line.strip(_WHITESPACE)]
        duplicates = set()
        for start, line_indices in enumerate(sliding_windows(nonblank, width)):
            window = tuple(lines[i].strip(_WHITESPACE) for i in line_indices)
            if window in seen:
                duplicates.update(range(start, start + width))
            seen.add(window)
        removed = {
            i
            for start, end in positions_to_ranges(duplicates)
            for i in range(nonblank[start], nonblank[end - 1] + 1)
        }
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result[doc_id] = (deduplicated_text if removed else text, len(removed))
    return result


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, ratio: float, epochs: int
) -> dict:
    capped = {}
    while True:
        remaining_budget = ratio * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: float(epochs * sizes[source])
            for source in targets
            if targets[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def cluster_by_jaccard(
    texts: Texts, threshold: Fraction = Fraction(3, 4), width: int = 5
) -> list[tuple[int, int, int, int]]:
    """Return (document ID, shingle count, component ID, link count) for each document."""
    tokenized = {
        doc_id: words((text or "").translate(_ASCII_LOWERCASE_TABLE))
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(map(" ".join, sliding_windows(tokens, min(width, len(tokens)))))
        for doc_id, tokens in tokenized.items()
    }
    components, link_counts = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts.update((left, right))
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in texts
    ]


def text_statistics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    repeated = {
        start + offset
        for start, window in enumerate(sliding_windows(tokens, 3))
        if counts[window] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def find_duplicate_passages(texts: Texts, width: int) -> dict[int, set[int]]:
    """Return each document's word positions that belong to a passage seen in an earlier document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        windows = sliding_windows(words(text), width)
        result[doc_id] = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
    return result


def find_benchmark_matches(
    texts: Texts, items: Texts, width: int = 10
) -> dict[int, tuple[set[int], list[str]]]:
    """Return the matched word positions and benchmark item IDs for each document."""
    inverted_index: dict[tuple, set[str]] = {}
    for item_id, text in items.items():
        tokens = normalized_words(text)
        for window in sliding_windows(tokens, min(width, len(tokens))):
            inverted_index.setdefault(window, set()).add(str(item_id))
    lengths = {len(window) for window in inverted_index}
    result = {}
    for doc_id, text in texts.items():
        tokens = normalized_words(text)
        candidates = (
            entry
            for length in lengths
            for entry in enumerate(sliding_windows(tokens, length))
        )
        matches = [
            (start, window) for start, window in candidates if window in inverted_index
        ]
        hit_positions = {
            start + offset for start, window in matches for offset in range(len(window))
        }
        result[doc_id] = (
            hit_positions,
            sorted({item for _, window in matches for item in inverted_index[window]}),
        )
    return result


def split_url(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.translate(_ASCII_LOWERCASE_TABLE), slash + path


def site_rule(url: str | None, sites: Iterable[str]) -> str | None:
    host, path = split_url(url)
    rules = {site: split_url(f"://{site}") for site in sites}
    matches = [
        site
        for site, (domain, prefix) in rules.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches, key=len, default=None)


def glob_matches(pattern: str, text: str) -> bool:
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\\.|\*\*|.", pattern, re.DOTALL)
    regex = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return bool(re.fullmatch(regex, text, re.DOTALL))


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(
    text: str | None, patterns: Mapping[str, tuple]
) -> list[tuple[int, int, str]]:
    spans = (
        (*match.span(), kind)
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span[0])


def group_spelling_variants(counts, min_length=6, min_count=5, dominance=5):
    """Return (word, form, root, n, n_near, form_n) rows by trying every single-character edit of every word."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = {"", *"".join(counts)}
    corrections = {}
    n_neighbours = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skipped :])
            for i in range(len(word) + 1)
            for skipped in (0, 1)
        ]
        variants = {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in letters
            if prefix + letter + suffix in counts
        }
        best, n_neighbours[word] = (
            min(
                variants - {word},
                key=lambda variant: (-counts[variant], variant),
                default=None,
            ),
            len(variants) - 1,
        )
        corrections[word] = best if counts.get(best, 0) >= dominance * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            n_neighbours[word],
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def propagate_seed_labels(edges, seeds, settings):
    """Propagate seed labels over edges such as ``(17, "call <number>")``; return (confidence, label) per string."""
    labelled, patterns = {node: (1.0, label) for node, label in seeds.items()}, {
        pattern for _, pattern in edges
    }
    while True:
        candidates = {}
        for pattern, label in (
            (pattern, label) for pattern in patterns for label in set(seeds.values())
        ):
            matched = {node for node, edge_pattern in edges if edge_pattern == pattern}
            background = {
                node
                for node, edge_pattern in edges
                if edge_pattern.split("<")[1] == pattern.split("<")[1]
            } - matched
            scores = {
                node: confidence
                for node, (confidence, node_label) in labelled.items()
                if node_label == label
            }
            evidence, background_evidence = (
                sum(scores.get(node, 0) for node in nodes)
                for nodes in (matched, background)
            )
            confidence = mean = evidence / (len(matched) + settings.doubt)
            if (
                lower_bound := (evidence - settings.doubt * evidence**0.5)
                / len(matched)
            ) > 0:
                excess_fraction = (
                    1
                    - background_evidence
                    / (len(background) + settings.doubt)
                    / lower_bound
                )
                confidence = max(
                    mean, excess_fraction * min(mean / settings.known_share, 1)
                )
            if (
                len(matched & scores.keys()) >= settings.min_support
                and confidence >= settings.min_confidence
            ):
                candidates |= {
                    node: max(
                        candidates.get(node, ()), (confidence * settings.damping, label)
                    )
                    for node in matched
                }
        updates = {
            node: candidate
            for node, candidate in candidates.items()
            if candidate[0] >= labelled.get(node, [0])[0] + settings.tolerance
        }
        if not updates:
            return labelled
        labelled |= updates
