"""Tests for datasets with declared schemas, glob patterns and Avro container files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lakepost.errors import OptionError, SchemaError
from lakepost.formats import get_data_source
from lakepost.functions.globs import glob_to_regex, matches_glob
from lakepost.jobs import scanning
from lakepost.plans import exports, lake
from lakepost.schemas import SCORE
from lakepost.sinks.store import Store
from lakepost.sources.avro_containers import read_binary_files, read_containers
from lakepost.sources.datasets import SAMPLING_COLUMN, Dataset
from tests import brute_force
from tests.builders import (
    AVRO_SYNC_MARKER,
    encode_avro_bytes,
    encode_avro_long,
    make_dataframe,
    collect_sorted_rows,
    make_record_schema,
    make_avro_container,
    write_tables,
)
from tests.odd_tables import EDGE_CASE_TEXTS

ID_NOTE_SCHEMA = make_record_schema(ID="long", NOTE=["null", "string"])


def listed(files: dict[str, bytes]) -> list[dict]:
    """Build file listing rows whose IDs all map to shard 15."""
    return [
        {"file_id": 16 * index - 17, "file_path": path, "file_bytes": content}
        for index, (path, content) in enumerate(files.items())
    ]


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_selects_files_by_glob_and_resolves_columns_by_name(
    spark, tmp_path, file_format
):
    for day in (10, 11, 20):
        df = spark.range(2, numPartitions=1).selectExpr(
            "'x' NOTE", "1 OTHER", f"{day}L ID"
        )
        df.write.save(f"{tmp_path}/day-{day}", get_data_source(file_format))
    dataset = Dataset(f"{tmp_path}/day-1?/part-*", ID_NOTE_SCHEMA.struct, file_format)
    assert collect_sorted_rows(dataset.read_checked(spark)) == [
        (10, "x"),
        (10, "x"),
        (11, "x"),
        (11, "x"),
    ]

    sampling_values = collect_sorted_rows(
        dataset.read_with_draw(spark), SAMPLING_COLUMN
    )
    assert len(set(sampling_values)) == 4
    assert (
        collect_sorted_rows(dataset.read_with_draw(spark), SAMPLING_COLUMN)
        == sampling_values
    )


@pytest.mark.parametrize("file_format", ["orc", "Parquet", ""])
def test_rejects_unknown_format(file_format):
    with pytest.raises(OptionError):
        Dataset("anywhere", ID_NOTE_SCHEMA.struct, file_format)


@pytest.mark.parametrize("misfit", [{"note": ["x"]}, {"id": ["1"], "note": ["x"]}])
def test_rejects_dataset_with_schema_mismatch_in_one_file(spark, tmp_path, misfit):
    pq.write_table(pa.table({"id": [1], "note": ["x"]}), tmp_path / "a.parquet")
    pq.write_table(pa.table(misfit), tmp_path / "b.parquet")
    with pytest.raises(SchemaError, match="id is"):
        Dataset(str(tmp_path), ID_NOTE_SCHEMA.struct).check(spark)


def test_rows_missing_required_field_are_quarantined(tmp_path, store):
    pq.write_table(
        pa.table({"id": [0, None], "note": [None, "x"]}), tmp_path / "a.parquet"
    )
    assert collect_sorted_rows(
        scanning.scan_valid_records(f"{tmp_path}/a.parquet", ID_NOTE_SCHEMA, store)
    ) == [(0, None)]
    assert collect_sorted_rows(store.read("quarantine")) == [(None, "x", "ID")]


@pytest.mark.parametrize(("old", "new"), ["ab", "ba"])
def test_schema_merge_allows_missing_columns_but_rejects_type_changes(
    spark, tmp_path, old, new
):
    def merge_versions(run_name: str):
        store = Store(spark, f"{tmp_path}/{run_name}")
        return scanning.merge_schema_versions(
            {"lake": f"{tmp_path}/*.parquet"}, ID_NOTE_SCHEMA, store
        )

    pq.write_table(pa.table({"id": [1]}), tmp_path / f"{old}.parquet")
    pq.write_table(pa.table({"note": ["x"], "id": [2]}), tmp_path / f"{new}.parquet")
    assert collect_sorted_rows(merge_versions("first")) == [
        ("lake", 1, None),
        ("lake", 2, "x"),
    ]
    pq.write_table(pa.table({"id": [3], "note": [3]}), tmp_path / "c d%20.parquet")
    with pytest.raises(SchemaError, match="note is bigint"):
        merge_versions("second")


@pytest.mark.parametrize(("good", "bad"), ["ab", "ba"])
@pytest.mark.parametrize("misfit", ["'x' NOTE", "'1' ID, 'x' NOTE"])
def test_validates_every_avro_file_header(spark, tmp_path, good, bad, misfit):
    for name, columns in {good: "1L ID, 'x' NOTE", bad: misfit}.items():
        spark.sql(f"SELECT {columns}").write.save(
            f"{tmp_path}/{name}", get_data_source("avro")
        )
    with pytest.raises(SchemaError, match=f"/{bad}/.*id is"):
        Dataset(f"{tmp_path}/*/*.avro", ID_NOTE_SCHEMA.struct, "avro").check(
            spark, evolving=True
        )


def test_accepts_partition_columns_but_rejects_corrupt_file(spark, tmp_path):
    spark.sql("SELECT 1L id, 'x' note").write.partitionBy("id").parquet(
        f"{tmp_path}/lake"
    )
    dataset = Dataset(f"{tmp_path}/lake", ID_NOTE_SCHEMA.struct)
    assert collect_sorted_rows(dataset.read_checked(spark), "id", "note") == [(1, "x")]
    (tmp_path / "lake" / "id=1" / "cut.parquet").write_bytes(b"PAR1")
    with pytest.raises(SchemaError, match="cut.parquet cannot be read"):
        dataset.check(spark)


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ("a/*", {"a/", "a/b", "a/_b", "a/b\n"}),
        ("a?b", {"a.b", "a,b"}),
        ("a[!.]b", {"a,b"}),
        ("{a.b,a/{b,_b}}", {"a.b", "a/b", "a/_b"}),
        ("[A-Z]/b", {"A/b"}),
        (r"\*", {"*"}),
    ],
)
def test_globs_match_full_paths(spark, pattern, matching):
    paths = ["a/", "a/b", "a/_b", "a/b\n", "a/b/c", "a.b", "a,b", "A/b", "xa/b", "*"]
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    matched_df = paths_df.filter(matches_glob(col("path"), pattern))
    assert {row.path for row in matched_df.collect()} == matching


@pytest.mark.parametrize("pattern", ["{a,b", "[a", "[z-a]"])
def test_rejects_malformed_glob(pattern):
    with pytest.raises(OptionError):
        glob_to_regex(pattern)


def test_file_is_readable_only_if_it_ends_on_block_boundary(spark, tmp_path):
    container = make_avro_container(["a", "b"], [""])
    files = {
        f"scores/dt=2024-03-27/_{size}": container[:size]
        for size in range(len(container) + 1)
    }
    files["scores/dt=2024-03-10/trailing"] = container + b"\0"
    files["scores/dt=2024-03-28/unmatched"] = files["scores/dt=2024-03-10/deep/er"] = (
        container
    )
    record_counts = {
        len(make_avro_container()): 0,
        len(make_avro_container(["a", "b"])): 2,
        len(container): 3,
    }

    actual_df = lake.scan_file_pattern(
        spark, write_tables(tmp_path, score_files=listed(files))
    )
    assert collect_sorted_rows(actual_df, "n_bytes", "readable", "n_records") == [
        (size, size in record_counts, record_counts.get(size))
        for size in range(len(container) + 2)
    ]


@pytest.mark.usefixtures("sliced")
def test_avro_export_sends_all_records_from_readable_files_in_order(
    spark, tmp_path, new_stores
):
    files = {
        "scores/dt=1/part-0.avro": make_avro_container(
            EDGE_CASE_TEXTS, EDGE_CASE_TEXTS
        ),
        "scores/dt=1/part-1.avro": make_avro_container(["whole"], ["cut off"])[:-1],
        "scores/dt=1/part-2.avro": make_avro_container(["wrong marker"])[:-1] + b"x",
        "scores/dt=1/part-3.avro": make_avro_container(["other schema"], field="other"),
        "scores/dt=1/PART-4.avro": make_avro_container(["unmatched"]),
        "scores/dt=2/part-5.avro": make_avro_container(),
        "scores/dt=0/part-6.avro": make_avro_container(
            EDGE_CASE_TEXTS[::-1], codec="deflate"
        ),
    }
    exported_df = exports.export_data_avro(
        spark, write_tables(tmp_path, score_files=listed(files))
    )
    assert collect_sorted_rows(exported_df) == [
        (15, index, len(texts), brute_force.render_scores_xml(texts))
        for index, texts in enumerate(
            brute_force.chunks(EDGE_CASE_TEXTS * 2 + EDGE_CASE_TEXTS[::-1], 50)
        )
    ]
    unreadable_files = collect_sorted_rows(
        new_stores[0].read("unreadable_files"), "file_path"
    )
    assert unreadable_files == [
        (f"scores/dt=1/part-{index}.avro",) for index in (1, 2, 3)
    ]


def test_files_with_nested_and_enum_fields_are_exported_and_counted(spark, tmp_path):
    nested_schema = make_record_schema(
        tags={"type": "array", "items": "string"},
        state={"type": "enum", "name": "state", "symbols": ["OLD", "NEW"]},
        transaction_scores=["string", "null"],
        scorer={
            "type": "record",
            "name": "scorer",
            "fields": [{"name": "n", "type": "long"}],
        },
    )
    columns = "array('a') tags", "'NEW' state", "string(9 - id) transaction_scores"
    records_df = spark.range(3, numPartitions=1).selectExpr(
        *columns, "struct(id n) scorer"
    )
    records_df.write.save(
        f"{tmp_path}/written",
        get_data_source("avro"),
        avroSchema=nested_schema.document,
    )
    content = next(tmp_path.glob("written/*.avro")).read_bytes()
    count_options = {
        "export_mode": "export_records_count",
        "source_format": "avro",
        "dataset": "*/*/*",
    }
    input_dir = write_tables(
        tmp_path / "tables",
        score_files=listed({"scores/dt=1/part-0.avro": content}),
        job_options=[{"job_id": 1, **count_options}],
    )
    exported_df = exports.export_data_avro(spark, input_dir)
    assert exported_df.first().payload == brute_force.render_scores_xml(["9", "8", "7"])
    assert collect_sorted_rows(exports.run_export_jobs(spark, input_dir)) == [
        (1, "count", 3, 1)
    ]


def test_migration_salvages_blocks_before_corruption_and_is_idempotent(spark, store):
    def make_container_with_block(
        n_records: int, data: bytes, codec: str = "null"
    ) -> bytes:
        prefix = make_avro_container(["a", ""], codec=codec)
        container = make_avro_container(["a", ""], ["z"], codec=codec)
        return (
            prefix
            + encode_avro_long(n_records)
            + encode_avro_bytes(data)
            + AVRO_SYNC_MARKER
            + container[len(prefix) :]
        )

    # These files are intentionally corrupt.
    salvageable = {
        "cut.tmp": make_avro_container(["a", ""], ["lost"])[:-3],
        "short": make_container_with_block(3, encode_avro_bytes(b"x")),
        "long": make_container_with_block(
            1, encode_avro_bytes(b"x") + encode_avro_bytes(b"")
        ),
        "negative": make_container_with_block(1, encode_avro_long(-5)),
        "no text": make_container_with_block(1, encode_avro_bytes(b"\xff")),
        "no deflate": make_container_with_block(1, b"\xff\xff", "deflate"),
    }
    unreadable = {
        "empty": b"",
        "header": make_avro_container()[:-1],
        "other": make_avro_container(["a"], field="other"),
    }
    intact = {
        "ANY NAME": make_avro_container(["a"], [], [""], codec="deflate"),
        "none": make_avro_container(),
    }
    files_df = make_dataframe(
        spark, "score_files", listed(salvageable | unreadable | intact)
    )

    for _ in range(2):
        records_df = scanning.migrate_containers(files_df, SCORE, store)
    assert collect_sorted_rows(
        records_df, "file_path", "ordinal", "transaction_scores", "salvaged"
    ) == [
        (path, ordinal, text, path in salvageable)
        for path in sorted([*salvageable, "ANY NAME"])
        for ordinal, text in ((1, "a"), (2, ""))
    ]
    bad_files_df = store.read("files").filter("problem IS NOT NULL")
    assert collect_sorted_rows(bad_files_df, "file_path") == [
        (path,) for path in sorted(salvageable | unreadable)
    ]


@pytest.mark.parametrize(
    "codec", ["uncompressed", "deflate", "snappy", "bzip2", "xz", "zstandard"]
)
def test_reads_spark_written_containers_and_reports_corrupt_files(
    spark, tmp_path, codec
):
    schema = make_record_schema(
        n=["null", "long"], text=["null", "string"], rate=["null", "double"]
    )
    rows = [(None, "", 0.5), (-(2**63), None, None), (2**63 - 1, "ё" * 999, -1.0)]
    writer = spark.createDataFrame(rows, schema.struct).coalesce(1).write
    writer.save(f"{tmp_path}/data", get_data_source("avro"), compression=codec)
    (tmp_path / "data" / "part-broken.avro").write_bytes(b"Obj\x01")

    result = read_containers(
        read_binary_files(spark, f"{tmp_path}/data/*.avro"), schema
    )
    assert collect_sorted_rows(result.records, *schema.columns) == rows
    assert collect_sorted_rows(result.unreadable, "problem") == [
        ("the file is cut off",)
    ]
