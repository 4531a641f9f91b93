import pytest


@pytest.fixture
def small_batches(configure):
    """Make groups span Arrow batches, and keep joins and shuffles from collapsing into one task."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
