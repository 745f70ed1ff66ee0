"""Configuration options for a modelling run."""

from dataclasses import dataclass

from reelcast.operators.vocabulary import MIN_TRAIN_MENTIONS

# With shrinkage, fewer boosting rounds than this leave predictions close to the mean label.
MIN_ROUNDS = 10


@dataclass(frozen=True)
class Options:
    """Modelling pipeline settings. The defaults configure a full run.

    Attributes:
        round_limit: maximum number of boosting rounds.
        patience: stop early after this many rounds without an improvement in validation error.
        search_rounds: number of boosting rounds for each grid search candidate.
        stack_rounds: number of boosting rounds for the stacking meta-model, whose search takes 600 fits.
        lookahead: cumulative learning rate allowed between split searches; see ``BoosterSettings``.
            The default batches five depth-wise or twenty leaf-limited rounds per search; 0 disables batching.
        min_train_mentions: minimum number of training mentions for a name to become a feature.
        impute_from_peers: impute missing ratings from films of the same year and language before using constants.
        use_corrections: apply the manual corrections table. If disabled, the table does not need to exist.
        significance: features are eliminated until no p-value exceeds this threshold.
        name_penalty: regularization strength for keyword, cast and crew effects.
        single_file: write the submission as a single file through one stream instead of a directory of part files.
    """

    round_limit: int = 5000
    patience: int = 500
    search_rounds: int = 100
    stack_rounds: int = 100
    lookahead: float = 0.2
    min_train_mentions: int = MIN_TRAIN_MENTIONS
    impute_from_peers: bool = True
    use_corrections: bool = True
    significance: float = 0.05
    name_penalty: float = 100.0
    single_file: bool = False

    def __post_init__(self) -> None:
        if min(self.round_limit, self.search_rounds, self.stack_rounds) < MIN_ROUNDS:
            raise ValueError(f"every number of trees must be at least {MIN_ROUNDS}")
        if min(self.patience, self.min_train_mentions) < 1:
            raise ValueError("patience and min_train_mentions must be at least 1")
        if self.patience >= self.round_limit:
            raise ValueError(
                "patience must be below round_limit, or boosting could never stop early"
            )
        if not 0 <= self.significance <= 1:
            raise ValueError("significance must lie between 0 and 1")
        if not 0 <= self.lookahead <= 1 or self.name_penalty <= 0:
            raise ValueError(
                "lookahead must lie between 0 and 1, and name_penalty must be positive"
            )


FULL = Options()

# Smoke-test preset: the same rows, folds and candidates with fewer boosting rounds.
QUICK = Options(
    round_limit=15, patience=5, search_rounds=MIN_ROUNDS, stack_rounds=MIN_ROUNDS
)
