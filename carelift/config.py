"""Defaults for the retention-uplift jobs.

Every value here is a parameter of some operator; the dataclasses are frozen so
a job can hand one configuration to many plans without surprises.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ObservationWindow:
    """The activity window the features describe.

    ``end`` is exclusive. ``split_days`` cuts the window into an early and a late
    period for trend features.
    """

    start: dt.datetime = dt.datetime(2025, 7, 1)
    end: dt.datetime = dt.datetime(2025, 7, 16)
    split_days: int = 7

    @property
    def days(self) -> int:
        return max(1, (self.end - self.start).days)

    @property
    def split(self) -> dt.datetime:
        return self.start + dt.timedelta(days=self.split_days)

    def literal(self, which: str) -> str:
        """SQL literal of ``start``, ``end`` or ``split`` as TIMESTAMP_NTZ."""
        value = {"start": self.start, "end": self.end, "split": self.split}[which]
        return f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'"

    def date_literal(self, which: str) -> str:
        value = {"start": self.start, "end": self.end, "split": self.split}[which]
        return f"DATE'{value:%Y-%m-%d}'"


DEFAULT_WINDOW = ObservationWindow()

# Recency given to a member with no dated event of a kind.
RECENCY_SENTINEL = 999

# Days-since-last-digital-event at or above which a member counts as disengaged.
DISENGAGED_DAYS = 11

# Diagnosis codes flagged exactly (diabetes, hypertension, dietary counselling),
# with the feature column each one feeds.
PRIORITY_CODES = (
    ("E11.9", "has_E11_9"),
    ("I10", "has_I10"),
    ("Z71.3", "has_Z71_3"),
)

# Diagnosis groups matched by prefix of the dotless code, and their weight in
# the severity score: back pain, diabetes, hypertension, reflux, diet counselling.
CODE_GROUPS = (
    ("icd_M54_back_pain", ("M54",), 1.0),
    ("icd_E11_diabetes", ("E11",), 2.0),
    ("icd_I10_htn", ("I10",), 1.5),
    ("icd_K21_gerd", ("K21",), 0.7),
    ("icd_Z713_diet", ("Z713",), 0.5),
)

# Trailing claim windows in days before the window end.
TRAILING_CLAIM_DAYS = (30, 90, 365)

# Hours of day whose sessions count as night use.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)

# Title keywords that mark health content (literal, case-insensitive substrings).
HEALTH_KEYWORDS = (
    "diet", "nutrition", "fiber", "meal", "meals", "exercise", "movement", "cardio",
    "strength", "sleep", "insomnia", "stress", "meditation", "resilience", "diabetes",
    "hypertension", "blood", "cholesterol", "hba1c", "cardiometabolic", "healthy", "weight",
)

# Health topics and their title keywords (literal, case-insensitive substrings).
TOPIC_KEYWORDS = (
    ("cardiometab", ("diabetes", "hba1c", "hypertension", "blood", "cholesterol", "cardio",
                     "cardiometabolic", "heart")),
    ("nutrition", ("diet", "nutrition", "fiber", "meal", "meals", "protein", "carb", "calorie",
                   "calories")),
    ("movement", ("exercise", "movement", "strength", "workout", "training", "walk", "walking",
                  "run", "running")),
    ("sleep", ("sleep", "insomnia", "bedtime")),
    ("resilience", ("stress", "meditation", "resilience", "mindfulness", "anxiety", "relax")),
)

WEB_MODES = ("agg_only", "counts", "ratios", "counts+conc")
TITLE_COUNT_PREFIX = "web_title_cnt__"
TITLE_RATIO_PREFIX = "web_title_ratio__"
# With more titles than this, the least visited ones share a few of the count columns.
MAX_TITLE_COLUMNS = 1000

# Policy evaluation.
MIN_ARM_WEIGHT = 30.0
POSITIVE_GUARD = 0.005
BREAK_EVEN_RATIOS = (0.0, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)
REPORT_FRACTIONS = (0.10, 0.30)
RISK_ALPHAS = (0.2, 0.6, 1.0, 1.2, 1.5)
PROB_CLIP = 1e-6
QINI_BINS = 100
SIZING_BINS = 200
SMOOTH_WIDTH = 9

# Models are fitted on at most so many members, drawn by a hash of the member key.
FIT_SAMPLE = 20000

# Model grid.
SEED = 42
N_FOLDS = 5
HOLDOUT_SHARE = 0.2
PROXY_HOLDOUT_SHARE = 0.35
FEATURE_COUNTS = (20, 40, 60, 80, 100)
MODEL_NAMES = ("A_logreg_tlearner", "B_boost_tlearner", "C_mlp_twohead")
RANDOM_SEED_OFFSET = 10000
STABILITY_SEED_OFFSET = 777

# Resamples of the members that tell how sure the grid's winner is.
RESAMPLES = 200

# Campaign economics.
LIFETIME_VALUES = (50, 100, 150)
CALL_COSTS = (2.0, 4.0, 6.0)
PROFIT_SCENARIOS = ((50, 6.0), (100, 4.0), (150, 2.0))
TARGET_LIST_SIZE = 1550
FLAG_SHARE = 0.30
FINAL_FEATURE_COUNT = 60
FINAL_ALPHA = 1.5


@dataclass(frozen=True)
class LogisticSettings:
    """L2 logistic regression as ``C`` times the weighted log loss plus half the squared norm."""

    C: float = 1.0
    max_iter: int = 100
    balanced: bool = True
    tol: float = 1e-6


@dataclass(frozen=True)
class BoostSettings:
    """Gradient-boosted trees for one arm or one label."""

    n_trees: int = 350
    depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.9
    feature_subset: float = 0.9
    max_bins: int = 32
    l2: float = 2.0
    patience: int | None = None


@dataclass(frozen=True)
class NetworkSettings:
    """Uplift network with a shared trunk and one head for each arm."""

    hidden: int = 256
    dropout: float = 0.25
    learning_rate: float = 8e-4
    weight_decay: float = 1e-4
    batch_size: int = 256
    max_grad_norm: float = 1.0
    epochs: int = 40
    patience: int = 8
    validation_share: float = 0.2


PROPENSITY_LOGISTIC = LogisticSettings(C=1.0)
OUTCOME_LOGISTIC = LogisticSettings(C=0.7)
ARM_BOOST = BoostSettings()
CLASSIFIER_BOOST = BoostSettings(n_trees=3000, depth=6, learning_rate=0.03, subsample=1.0,
                                 feature_subset=1.0, l2=3.0, patience=200)


@dataclass(frozen=True)
class GridSettings:
    """Sizes of the model grid; the defaults are the full published grid."""

    feature_counts: tuple = FEATURE_COUNTS
    models: tuple = MODEL_NAMES
    n_folds: int = N_FOLDS
    arm_boost: BoostSettings = ARM_BOOST
    classifier_boost: BoostSettings = CLASSIFIER_BOOST
    network: NetworkSettings = field(default_factory=NetworkSettings)
    seed: int = SEED
