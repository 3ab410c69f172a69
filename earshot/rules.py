"""Configuration for filtering readings and expiring positions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Per-installation settings for computing positions from readings.

    Attributes:
        beacon_prefix: Case-sensitive address prefix of the installation's beacons.
        sniffer_prefix: Case-sensitive address prefix of the installation's sniffers.
        window_s: Length of the epoch-aligned tumbling windows, each yielding one fix per beacon.
        expiry_s: TTL of a fix, after which it no longer indicates presence.
        grace_s: Allowed lateness of readings after a window ends, in a streaming run.
        clock_lead_s: Maximum clock skew allowed for a sniffer that runs ahead of the broker.
    """

    beacon_prefix: str = "18:7a:93:"
    sniffer_prefix: str = "b8:27:eb:"
    window_s: int = 10
    expiry_s: int = 180
    grace_s: int = 10
    clock_lead_s: int = 10

    def __post_init__(self) -> None:
        if self.window_s <= 0 or self.expiry_s <= 0:
            raise ValueError("window_s and expiry_s must be positive")
        if self.grace_s < 0 or self.clock_lead_s < 0:
            raise ValueError("grace_s and clock_lead_s must not be negative")


DEFAULT_RULES = Rules()
