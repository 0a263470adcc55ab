"""Configuration for report ingestion and A/B test detection."""

from dataclasses import dataclass

MIN_IMPS = 10_000
HEADER_SCAN_LINES = 15
RETENTION_DAYS = 365
DAILY_RUN_HOURS = (8, 18)

STRICT_DATE_FORMATS = ("yyyy-M-d",)
LENIENT_DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "M/d/yyyy", "yyyy-M-d HH:mm")


@dataclass(frozen=True)
class IngestSettings:
    """Settings for discovering, parsing and filtering reports.

    Attributes:
        sender: Sender address of report emails, matched exactly.
        lookback_days: Number of days before the run date to search for mail; None for no limit.
        max_threads: Maximum number of mail threads per run, newest first; None for no limit.
        header_scan_lines: Number of lines at the top of a file to scan for the header.
        min_imps: A tag is stored if one of its records in the file has more impressions than this.
        date_formats: Accepted Spark datetime patterns for record dates.
        skip_loaded: Whether to skip threads and files that the ledger lists as loaded.
    """

    sender: str = "reports@vendor.example"
    lookback_days: int | None = 2
    max_threads: int | None = None
    header_scan_lines: int = HEADER_SCAN_LINES
    min_imps: int = MIN_IMPS
    date_formats: tuple[str, ...] = STRICT_DATE_FORMATS
    skip_loaded: bool = True

    def __post_init__(self) -> None:
        if self.lookback_days is not None and self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if self.max_threads is not None and self.max_threads < 1:
            raise ValueError("max_threads must be at least 1")
        if not self.date_formats:
            raise ValueError("date_formats must name at least one format")


@dataclass(frozen=True)
class ExperimentSettings:
    """Settings for detecting and flagging A/B tests.

    Result columns are named ``default_*`` and ``active_*`` regardless of the control and treatment labels.

    Attributes:
        min_imps: A variant qualifies if one of its rows has more impressions than this.
        delta_threshold: A test is flagged if a rate changes by more than this fraction.
        control: Variant label of the control arm.
        treatment: Variant label of the treatment arm.
        min_variants: Minimum number of qualified variants in a test.
    """

    min_imps: int = MIN_IMPS
    delta_threshold: float = 0.10
    control: str = "default"
    treatment: str = "active"
    min_variants: int = 2

    def __post_init__(self) -> None:
        if self.control == self.treatment:
            raise ValueError("control and treatment must be different labels")


DEFAULT_INGEST = IngestSettings()
DEFAULT_EXPERIMENT = ExperimentSettings()
