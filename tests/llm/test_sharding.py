import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from flightmart.llm import queries
from flightmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import collect_by_id, documents, generate_text, read_sample_texts


def assert_balanced(assignments, num_shards):
    """Assert that slots are contiguous and each shard boundary is within the guaranteed tolerance of an even split."""
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for size, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = sum(shard_sizes) / num_shards
    tolerance = (
        max(0.005 * target_size, max(size for size, _, _ in assignments) / 2) + 1
    )
    assert all(
        abs(cumulative_size - target_size * i) <= tolerance
        for i, cumulative_size in enumerate(accumulate(shard_sizes), start=1)
    )


def test_splits_large_duplicate_groups_and_colocates_small_ones(spark, small_batches):
    texts = [generate_text(30, 0)] * 3000 + [
        generate_text(10 + seed % 40, seed) for seed in range(1, 3000)
    ] * 2
    assignments = collect_by_id(
        assign_shards(documents(spark, texts), 5), "size", "shard", "slot"
    )
    assert_balanced(assignments.values(), 5)
    assert len({assignments[i][1] for i in range(3000)}) > 1
    assert all(assignments[i][1] == assignments[i + 2999][1] for i in range(3000, 5999))
    assert (
        collect_by_id(
            assign_shards(documents(spark, texts, partitions=1), 5),
            "size",
            "shard",
            "slot",
        )
        == assignments
    )


def test_balances_skew_from_duplicate_rows_and_null_ids(spark, small_batches):
    texts = (
        [generate_text(30, 0)] * 2000
        + [generate_text(20, 1)] * 2000
        + [generate_text(20, seed) for seed in range(2000)]
    )
    ids = [7] * 2000 + [None] * 2000 + list(range(2000))

    def collect_assignments(num_partitions):
        sharded_df = assign_shards(documents(spark, texts, ids, num_partitions), 24)
        return sorted(
            sharded_df.select("size", "shard", "slot", "doc_id", "text").collect()
        )

    assignments = collect_assignments(3)
    assert_balanced([row[:3] for row in assignments], 24)
    assert Counter(row[3:] for row in assignments) == Counter(zip(ids, texts))
    assert collect_assignments(1) == assignments


def test_preserves_edge_case_rows(spark):
    docs_df = documents(
        spark, [None, "", "é", "é", "x" * 2_000_000, "no id"], [0, 1, 2, 2, 3, None]
    )
    assignments = (
        assign_shards(docs_df, 24).select("size", "shard", "slot", "key").collect()
    )
    assert sorted(row.size for row in assignments) == [8, 8, 10, 10, 13, 2_000_008]
    assert {row.key for row in assignments} == {"extra"}
    assert_balanced([row[:3] for row in assignments], 24)
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    texts = [generate_text(20, seed) for seed in range(200)]
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 3)
    assert collect_by_id(spark.read.parquet(str(tmp_path / "shards")), "text") == dict(
        enumerate(texts)
    )
    for path in (tmp_path / "shards" / "shard=1").glob("*.parquet"):
        slots = [row.slot for row in spark.read.parquet(str(path)).collect()]
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_text_column_is_shuffled_before_checksum(spark, tmp_path, capsys):
    documents(spark, [generate_text(20, seed) for seed in range(50)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    queries.balanced_shards(spark, str(tmp_path)).explain("formatted")
    (exchange_input,) = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert re.search(r"\btext#", exchange_input) and "text_crc32" not in exchange_input


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir):
    actual = collect_by_id(
        queries.balanced_shards(spark, sample_dir),
        "text_crc32",
        "size",
        "shard",
        "slot",
    )
    encoded = {
        doc_id: text.encode() for doc_id, text in read_sample_texts(sample_dir).items()
    }
    expected = {
        doc_id: (zlib.crc32(text), len(text) + 8) for doc_id, text in encoded.items()
    }
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == expected
    assert_balanced([row[1:] for row in actual.values()], queries.NUM_SHARDS)
