"""The bank's business rules for interpreting its ledger."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LedgerRules:
    """Codes and thresholds used to classify transfers."""

    home_bank: str = "01"
    other_bank: str = "02"
    unreadable_type_code: int = 99
    home_currency: str = "TWD"
    self_transfer_marker: str = "Y"
    # Common channel codes. Any other value also counts as a channel, but is slower to aggregate.
    channel_codes: tuple[str, ...] = (
        "01",
        "02",
        "03",
        "04",
        "05",
        "06",
        "07",
        "99",
        "UNK",
    )
    # Whether to parse times like 09:30:00. If False they become 0, like any unparseable time, and count as night.
    times_with_colons: bool = False
    first_night_hour: int = 22
    last_night_hour: int = 6
    # Days are integers; a day falls on a weekend if day % 7 is at least this value.
    first_weekend_day: int = 5
    # An amount is large above mean * large_multiple, and small below mean / small_divisor or small_floor.
    large_multiple: float = 2.0
    small_divisor: float = 10.0
    small_floor: float | None = 1e-9

    def __post_init__(self) -> None:
        if not 1 <= len(self.channel_codes) <= 62:
            raise ValueError("channel_codes must name between 1 and 62 channels")


DEFAULT_RULES = LedgerRules()
DEFAULT_SEED = 42
