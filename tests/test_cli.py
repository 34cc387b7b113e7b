"""End-to-end CLI tests for queue imports and data lake exports. The messages are synthetic."""

import shlex

import pytest

from lakepost import cli
from lakepost.sinks.store import Store
from tests.builders import (
    SMALL_CARD_SCHEMA,
    delivery,
    collect_sorted_rows,
    write_tables,
)
from tests.folder_queue import FolderQueue


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that passes a test schema file and expands ``$`` to ``tmp_path``."""
    (tmp_path / "card.avsc").write_text(SMALL_CARD_SCHEMA.document)
    deliveries = [delivery(40 * n, {"HPAN": f"a,{n}", "UTRNNO": -n}) for n in range(3)]
    write_tables(
        tmp_path,
        queue_messages=[*deliveries, delivery(1, {"HPAN": "b"}, queue_name="IN.B")],
    )

    def run_command(command: str) -> None:
        cli.main(
            shlex.split(f"{command} --schema $/card.avsc".replace("$", str(tmp_path)))
        )

    return run_command


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_import_export_round_trip(spark, tmp_path, run, file_format):
    run(
        f"""import --store $/in --messages $/queue_messages.parquet --queue IN.A --limit 2
            --key-field HPAN --format {file_format}"""
    )
    run(
        f"""export --store $/out --mode run --dataset $/in/records/*/part-* --format {file_format}
            --source-field HPAN --root-tag r --shards 1 --batch-size 5 --order-by UTRNNO
            --queue OUT --broker parquet --option path=$/broker"""
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/broker"), "destination", "payload"
    ) == [
        ("OUT", "<final/>"),
        ("OUT", "<r><HPAN>a;1</HPAN><HPAN>a;0</HPAN></r>"),
        ("OUT", "<records_count>2</records_count>"),
    ]


def test_client_sends_and_receives_messages(spark, tmp_path, run):
    client_args = (
        "--client tests.folder_queue:FolderQueue --option folder=$/broker --queue Q"
    )
    run(f"export --store $/out --mode final {client_args}")
    run(f"import --store $/in {client_args}")
    assert FolderQueue(f"{tmp_path}/broker").payloads("Q", "done") == ["<final/>"]
    quarantine_df = Store(spark, f"{tmp_path}/in").read("quarantine")
    assert collect_sorted_rows(quarantine_df, "reason", "payload") == [
        ("not_object", "<final/>")
    ]


def test_follow_command_is_idempotent(spark, tmp_path, run):
    for _ in range(2):
        run(
            "follow --store $/in --messages $/queue_messages.parquet --layout windows --seconds 60"
        )
    records_df = Store(spark, f"{tmp_path}/in").read("records")
    assert collect_sorted_rows(records_df.groupBy("window_start").count(), "count") == [
        (1,),
        (3,),
    ]


def test_runs_predefined_job_by_name(spark, store, tmp_path):
    tables_dir = write_tables(tmp_path, card_transactions=[{}, {}])
    cli.main(
        [
            "run",
            "exports.export_records_count",
            "--tables",
            tables_dir,
            "--store",
            store.folder,
        ]
    )
    assert collect_sorted_rows(
        Store(spark, store.folder).read("result"), "n_records"
    ) == [(2,)]
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "exports.unknown", "--tables", tables_dir, "--store", store.folder]
        )


@pytest.mark.parametrize(
    "command",
    [
        "export --mode finale",
        "export --mode count",
        "export --dataset $/card_archive.parquet --source-field HPAN --root-tag r --shards 1",
        "export --dataset $/job_options.parquet --mode count",
        "import --messages $/queue_messages.parquet --key-field TOKEN",
        "follow",
    ],
)
def test_exits_before_writing_on_invalid_options(tmp_path, run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{command} --store $/out")
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()
