import random
from datetime import date
from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from rollcall.session import materialize, passing_table, new_scratch_path
from rollcall.sinks.csv_files import read_csv, write_csv
from rollcall.sinks.store import ROWS, SchemaMismatchError, Store, WriteConflictError
from rollcall.sources.warehouse import create_views
from tests.compare import assert_same_rows, read_csv_rows
from tests.samples import make_df


def create_key_value_df(spark, *rows):
    return make_df(spark, "key bigint, value string", rows)


def test_multi_table_changes_are_visible_only_after_commit(spark, tmp_path):
    Store(spark, str(tmp_path)).publish(create_key_value_df(spark, (1, "old")))
    writer = Store(spark, str(tmp_path))
    snapshot_df = writer.read()
    writer.overwrite(ROWS, make_df(spark, "other date", [(date(2026, 1, 1),)]))
    writer.append("log", create_key_value_df(spark, (2, "entry")))

    reader = Store(spark, str(tmp_path))
    assert_same_rows(reader.read(), [(1, "old")])
    assert not reader.has("log")

    writer.commit()
    reader = Store(spark, str(tmp_path))
    assert_same_rows(reader.read(), [(date(2026, 1, 1),)])
    assert_same_rows(reader.read("log"), [(2, "entry")])
    assert_same_rows(snapshot_df, [(1, "old")])


def test_second_concurrent_writer_raises_write_conflict(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.publish(create_key_value_df(spark, (1, "first")))
    with pytest.raises(WriteConflictError):
        second_writer.publish(create_key_value_df(spark, (1, "second")))
    assert_same_rows(Store(spark, str(tmp_path)).read(), [(1, "first")])


def test_store_opens_at_latest_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version in range(18):
        assert Store(spark, str(tmp_path)).version == version
        store.commit()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append(ROWS, create_key_value_df(spark, (1, "a")))
    with pytest.raises(SchemaMismatchError):
        store.append(ROWS, make_df(spark, "key string, value string", [("1", "a")]))


def test_upsert_rewrites_only_affected_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for rows in (
        [(1, "untouched")],
        [(2, "old"), (None, "old"), (3, "kept")],
        [(4, "old")],
    ):
        store.append(ROWS, create_key_value_df(spark, *rows))
    unchanged_folder, *changed_folders = store.folders()
    store.upsert(
        ROWS,
        create_key_value_df(spark, (2, "new"), (None, "new"), (4, "new"), (5, "new")),
        ["key"],
    )

    assert_same_rows(
        store.read(),
        [
            (1, "untouched"),
            (2, "new"),
            (None, "new"),
            (3, "kept"),
            (4, "new"),
            (5, "new"),
        ],
    )
    assert len(store.folders()) == 3 and unchanged_folder in store.folders()
    assert all(
        Path(folder).exists() and folder not in store.folders()
        for folder in changed_folders
    )


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, tmp_path):
    store = Store(spark, str(tmp_path / "pairs"))
    for key in (1, 2):
        store.append(ROWS, create_key_value_df(spark, (key, "kept")))
        store.commit()
    original_folders = store.folders()
    store.compact()
    store.commit()
    Store(spark, store.path).append(
        ROWS, create_key_value_df(spark, (3, "may yet be committed"))
    )

    assert len(store.folders()) == 1
    assert store.unlisted_folders() == original_folders
    create_views(spark, str(tmp_path))
    assert_same_rows(spark.sql("SELECT * FROM pairs"), [(1, "kept"), (2, "kept")])


def test_csv_round_trips_arbitrary_text_with_spark_and_external_readers(
    spark, tmp_path
):
    characters = [
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\0",
        "#",
        "\N{SLIGHTLY SMILING FACE}",
    ]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(characters, repeat=length)
    ]
    texts += [
        "left",
        "null",
        "\\N",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
        "x" * 200_000,
    ]
    rows = [
        ("left", "right"),
        (None, None),
        *zip(texts, random.Random(1).sample(texts, len(texts)), strict=True),
    ]
    input_df = make_df(spark, "left string, right string", rows)
    write_csv(input_df, str(tmp_path / "out"))

    result_df = read_csv(spark, [str(tmp_path / "out")], input_df.schema)
    assert_same_rows(result_df, [(left or None, right or None) for left, right in rows])
    external_rows = [tuple(row.values()) for row in read_csv_rows(tmp_path / "out")]
    assert_same_rows(external_rows, [(left or "", right or "") for left, right in rows])


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).select(F.uuid()))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert_same_rows(materialized_df, materialized_df.collect())


def test_temporary_table_cleanup_deletes_only_its_own_folder(spark):
    with passing_table(spark.range(3)) as temp_df:
        materialized_df = materialize(temp_df)
        folder = Path(urlsplit(temp_df.inputFiles()[0]).path).parent
    assert not folder.exists()
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
