"""Progress logging, flushed line by line so that progress is readable even if a run is killed."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    from_json,
    inline,
    lit,
    max_by,
    regexp_extract_all,
    struct,
)

from tillscope.sources.literals import create_literal_df
from tillscope.storage.files import SharedPath

log = logging.getLogger(__name__)

SECTIONS = ("loading", "behavior", "segmentation", "activity", "model", "dashboard")
NOT_STARTED = "not_started"
STARTED = "started"
FINISHED = "finished"

_LOG_FORMATTER = logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
_ENTRY_PATTERN = rf"(?md)^\S+ \S+ INFO {__name__}: (\{{.*\}})\n"
_ENTRY_SCHEMA = "section string, status string, figures map<string, double>"


class ProgressLogger:
    """Logs each section's status and metrics to ``append``, or to the package logger by default."""

    def __init__(self, append: Callable[[str], None] | None = None) -> None:
        # Bypass the shared logger, whose records also reach concurrent runs.
        self._sink = _CallbackHandler(append) if append else log

    @contextmanager
    def section(self, name: str) -> Iterator[dict[str, float | None]]:
        """Yield a dict for the section's metrics, logged in the same entry as its completion."""
        metrics = {}
        self.note(name, STARTED, {})
        yield metrics
        self.note(name, FINISHED, metrics)

    def note(
        self, section: str, status: str, metrics: Mapping[str, float | None]
    ) -> None:
        entry = json.dumps({"section": section, "status": status, "figures": metrics})
        self._sink.handle(
            log.makeRecord(log.name, logging.INFO, "", 0, entry, (), None)
        )


class _CallbackHandler(logging.Handler):
    def __init__(self, append: Callable[[str], None]) -> None:
        super().__init__()
        self._append = append

    def emit(self, record: logging.LogRecord) -> None:
        self._append(_LOG_FORMATTER.format(record) + "\n")


@contextmanager
def logging_to(file: SharedPath) -> Iterator[Callable[[str], None]]:
    """Write package logs and uncaught exceptions to a new ``file``; yield its append callback."""
    package_logger = logging.getLogger("tillscope")
    with file.growing() as append:
        previous_level = package_logger.level
        handler = _CallbackHandler(append)
        handler.addFilter(lambda record: record.name != log.name)
        package_logger.setLevel(min(package_logger.getEffectiveLevel(), logging.INFO))
        package_logger.addHandler(handler)
        try:
            yield append
        except Exception:
            package_logger.exception("The analysis failed")
            raise
        finally:
            package_logger.removeHandler(handler)
            package_logger.setLevel(previous_level)


def read_progress(spark: SparkSession, log_file: str) -> DataFrame:
    """Parse a run's log into rows of ``section``, ``metric``, ``status`` and ``value``.

    A section with no metrics gets one row with metric ``none``. A truncated last line is ignored.
    """
    # Spark's readers rely on the listed file length, which is stale if the file was never closed.
    entries = (
        create_literal_df(
            spark, [(SharedPath(spark, log_file).read_text(),)], "value string"
        )
        .select(
            explode(regexp_extract_all("value", lit(_ENTRY_PATTERN))).alias("entry")
        )
        .select(inline(array(from_json("entry", _ENTRY_SCHEMA))))
    )
    latest_entry = max_by(struct("status", "figures"), col("status") == FINISHED)
    return (
        create_literal_df(spark, [(name,) for name in SECTIONS], "section string")
        .join(
            entries.groupBy("section").agg(latest_entry.alias("last")),
            "section",
            "left",
        )
        .select(
            "section",
            "last.status",
            explode_outer("last.figures").alias("metric", "value"),
        )
        .fillna({"metric": "none", "status": NOT_STARTED})
        .select("section", "metric", "status", "value")
    )
