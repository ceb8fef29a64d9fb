"""The main job: load a folder into staging, then refresh the fact table.

The two steps commit separately. Each commits a run ID marker atomically with its data, so an applied
step is always recorded. To resume a run interrupted between the steps, restart it with the same ID;
loading twice would duplicate rows with null keys.
"""

import logging
import uuid
from collections.abc import Callable
from datetime import date, datetime

from tickermart.errors import InputRejectedError
from tickermart.functions.fields import DEFAULT_PARSE_OPTIONS, ParseOptions
from tickermart.plans.load import load_folder
from tickermart.plans.mart import Mart
from tickermart.plans.refresh import refresh_fact
from tickermart.schemas import CUTOFF_DATE, FACT, STAGING, TableLayout
from tickermart.sources.folder import PRICE_FILE_PATTERN

log = logging.getLogger(__name__)

RETRIES = 2


def load_and_refresh(
    mart: Mart,
    folder: str,
    run_time: datetime,
    *,
    since: date = CUTOFF_DATE,
    pattern: str = PRICE_FILE_PATTERN,
    spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
    stamp_inserts: bool = False,
    run_id: str | None = None,
    retries: int = RETRIES,
    stop_after_load: bool = False,
) -> None:
    """Upsert the folder's price files into staging, then refresh the fact table from all of staging.

    Args:
        run_id: Run identifier. Steps that already committed under this ID are skipped.
        retries: Maximum number of retries per step. Rejected input is never retried.
        stop_after_load: Defer the refresh to a later call, for example to inspect staging first.

    Raises:
        InputRejectedError: The load was rejected. Neither table changed.
    """
    run_id = run_id or uuid.uuid4().hex
    log.info("Starting run %s", run_id)
    marker = f"run/{run_id}"
    write_options = {
        "stamp_inserts": stamp_inserts,
        "marks": {marker: run_time.isoformat()},
    }
    read_options = {"pattern": pattern, "spelling": spelling}
    _run_until_committed(
        mart,
        STAGING,
        marker,
        retries,
        lambda: load_folder(mart, folder, run_time, **read_options, **write_options),
    )
    if not stop_after_load:
        _run_until_committed(
            mart,
            FACT,
            marker,
            retries,
            lambda: refresh_fact(mart, run_time, since=since, **write_options),
        )


def _run_until_committed(
    mart: Mart,
    layout: TableLayout,
    marker: str,
    retries: int,
    step: Callable[[], object],
) -> None:
    """Run a step with retries until its table has the commit marker. A step can fail after it has committed."""
    failures = 0
    while marker not in mart.open(layout).marks:
        try:
            step()
        except InputRejectedError:
            raise
        except Exception:
            failures += 1
            if failures > retries:
                raise
            log.exception(
                "Updating %s failed; retry %d of %d", layout.name, failures, retries
            )
