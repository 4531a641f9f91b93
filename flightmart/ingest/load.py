"""Load numbered lines into the staging table, quarantining rejects and auditing row counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.clock import log_timestamp_literal, utc_now
from flightmart.functions.measures import sum_or_zero
from flightmart.schemas import LOAD_LOG, STAGING, STG_FLIGHTS
from flightmart.sources.delimited import HEADER_LINE, parse_records
from flightmart.sources.store import TARGET, Store

QUARANTINE_TABLE = "load_rejects"
LOAD_HISTORY_TABLE = "load_log"

REJECT_COLUMNS = ["file_name", "line_no", "line", "reason", "column_name", "bad_value"]


@dataclass(frozen=True)
class LoadResult:
    """Output of one load: loaded rows with file_name and line_no, rejected lines, and one audit row per file."""

    rows: DataFrame
    rejects: DataFrame
    audit: DataFrame


def load_staging(store: Store, lines: DataFrame, *, append: bool = False) -> LoadResult:
    """Overwrite or append to the staging and quarantine tables, and log each file.

    Lines are read, parsed and written exactly once, in a single stage. Malformed lines are quarantined
    instead of failing the load. Audit counts are computed from the stored data.
    """
    is_data = F.col("line_no") > HEADER_LINE
    is_rejected = F.col("reason").isNotNull()
    records = parse_records(lines).withColumns(
        {
            "line_bytes": F.octet_length("line") + 1,
            "line": F.when(is_rejected, F.col("line")),
        }
    )
    target = (
        F.when(~is_data, "header")
        .when(is_rejected, QUARANTINE_TABLE)
        .otherwise(STG_FLIGHTS)
    )
    with store.edit() as txn:
        if not append:
            txn.forget(STG_FLIGHTS, QUARANTINE_TABLE)
        stored = txn.append_each(
            records,
            target,
            {STG_FLIGHTS: STAGING.names, QUARANTINE_TABLE: REJECT_COLUMNS},
        )
        audit = txn.append(LOAD_HISTORY_TABLE, _build_audit_rows(stored))
    return LoadResult(
        rows=stored.filter(F.col(TARGET) == STG_FLIGHTS).select(
            *STAGING.names, "file_name", "line_no"
        ),
        rejects=stored.filter(F.col(TARGET) == QUARANTINE_TABLE).select(
            *REJECT_COLUMNS
        ),
        audit=audit,
    )


def quarantine_rejects(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the lines a load would reject, without loading the valid ones."""
    records = parse_records(lines.filter(F.col("line_no") > HEADER_LINE))
    # Avoid a plain filter: predicate pushdown would move it below the parser and repeat the parsing for every field.
    rejects = records.select(
        F.inline(F.when(F.isnotnull("reason"), F.array(F.struct(*REJECT_COLUMNS))))
    )
    return store.replace(QUARANTINE_TABLE, rejects)


def _build_audit_rows(stored: DataFrame) -> DataFrame:
    """Build one load-log row per file, plus ``first_error_line``. ``file_bytes`` is the uncompressed size."""
    outcomes = stored.groupBy("file_name", TARGET, "reason", "column_name").agg(
        F.count("*").alias("lines"),
        F.sum("line_bytes").alias("bytes"),
        F.min("line_no").alias("first_line"),
    )
    is_loaded = F.col(TARGET) == STG_FLIGHTS
    is_rejected = F.col(TARGET) == QUARANTINE_TABLE
    error_line = F.when(is_rejected, F.col("first_line"))
    file_stats = outcomes.groupBy("file_name").agg(
        F.sum("bytes").alias("file_bytes"),
        sum_or_zero(F.when(is_loaded, F.col("lines"))).alias("rows_loaded"),
        sum_or_zero(F.when(is_rejected, F.col("lines"))).alias("error_count"),
        F.min_by(F.concat_ws(" in ", "reason", "column_name"), error_line).alias(
            "first_error"
        ),
        F.min(error_line).alias("first_error_line"),
    )
    rows_loaded = F.col("rows_loaded")
    error_count = F.col("error_count")
    now = log_timestamp_literal(utc_now())
    return file_stats.withColumns(
        {
            "load_id": F.xxhash64("file_name", now),
            "table_name": F.lit(STG_FLIGHTS),
            "loaded_at": now,
            "status": F.when(error_count == 0, "loaded")
            .when(rows_loaded == 0, "failed")
            .otherwise("partial"),
            "rows_parsed": rows_loaded + error_count,
        }
    ).select(*LOAD_LOG.names, "first_error_line")
