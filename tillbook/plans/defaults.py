"""Default job parameters: the first quarter of 2024, and dry-run uploads with no network access.

No job reads the system clock, so results are reproducible. The CLI passes in the current date.
"""

from tillbook.operators.settings import Overrides
from tillbook.parameters import DEFAULT_DATE_COLUMN, DEFAULT_VAT_RATE, Period
from tillbook.sinks.delivery import Courier
from tillbook.sinks.receivers import DryRunReceiver

QUARTER = Period.of("2024-01-01", "2024-03-31")
EXPORT_DATE = "2024-01-15"
SYNC_TIMESTAMPS = ("2024-01-15 13:00:00", "2024-01-15 20:00:00")
RUN_DATE = "2024-02-01"
DUE_TIMESTAMPS = ("2024-02-01 12:00:00", "2024-02-01 23:30:00")
SERVICE_START = "2024-01-01 00:00:00"
LAST_RUN_AS_OF = "2024-03-01 00:00:00"
PRESENCE_AS_OF = "2024-04-03 00:00:00"
HOLDOUT_START_DATE = "2024-03-01"

DRY_RUN_UPLOADER = Courier(DryRunReceiver())
DRY_RUN_UPLOADER_WITH_AUTH = Courier(DryRunReceiver(require_key=True))

# Applies the same settings to all tills, regardless of their own configuration. The URL cannot resolve.
UNIFORM_OVERRIDES = Overrides(
    DEFAULT_VAT_RATE, DEFAULT_DATE_COLUMN, "https://dry-run.invalid/"
)
