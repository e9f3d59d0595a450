"""Constants and default settings shared by all jobs."""

from dataclasses import dataclass

LEVELS = ("y2", "y3", "y4")
ROOT_LEVEL = LEVELS[0]
MISSING = "__MISSING__"
TEXT_COLUMNS = ("ticket_summary", "interaction_content")


@dataclass(frozen=True)
class DeskConfig:
    """Boilerplate strings specific to a support desk, matched during text cleaning."""

    vendor: str = "Quorvexa"
    phone_brand: str = "Quorvexa"
    address_mask: str = "xxxxx@xxxx.test"
    legal_footer: str = "Ltd is registered in Port Elsmarrow"


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the train/test split."""

    test_share: float = 0.2
    seed: int = 42
    min_class_rows: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, got {self.test_share}"
            )


@dataclass(frozen=True)
class VocabularySettings:
    """Settings for vocabulary selection and term frequency scaling."""

    max_terms: int = 2000
    min_doc_freq: int = 4
    max_doc_share: float = 0.9
    min_words: int = 1
    max_words: int = 2
    sublinear_tf: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.max_words:
            raise ValueError("terms need 1 <= min_words <= max_words")


@dataclass(frozen=True)
class Settings:
    """Settings for building training features from labelled tickets."""

    desk: DeskConfig = DeskConfig()
    split: SplitSettings = SplitSettings()
    vocabulary: VocabularySettings = VocabularySettings()


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds on weekly metrics that trigger a retraining alert."""

    max_label_distance: float = 0.15
    min_chained_accuracy: float = 0.65
    min_rows: int = 10
