"""Tests for Store commits and shared directory resolution."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cartulary import Store
from cartulary.jobs.transfer import compact_tables
from cartulary.session import configure, get_shared_dir
from cartulary.sources.store import (
    RANGE_BYTES_SETTING,
    Append,
    ProgressMarker,
    Replace,
    Upsert,
)
from tests.support import stopped_at_commit, values


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, text string")


def test_upserts_and_appends_persist_across_merge_reopen_and_compaction(
    spark, store_on
):
    store, expected = store_on(), {0: "first"}
    store.commit({"notes": Replace(table(spark, (0, "first")))})
    for step in range(1, 8):
        store.commit(
            {
                "notes": Upsert(table(spark, (step // 2, f"changed {step}"))),
                "step": ProgressMarker(step),
            }
        )
        store.commit({"notes": Append(table(spark, (step + 1, "added")))})
        expected.update({step // 2: f"changed {step}", step + 1: "added"})
    reopened = Store(spark, store.root)
    assert dict(values(reopened.read("notes"), "id", "text")) == expected
    assert reopened.mark("step") == 7

    compact_tables(reopened, ["notes"])
    assert len(reopened.folders("notes")) == 1
    assert values(reopened.read("notes"), "id", "text") == sorted(expected.items())


def test_upsert_rewrites_only_affected_key_range_and_reads_avoid_shuffle(
    spark, new_folder, capsys
):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(RANGE_BYTES_SETTING, "8000")
    store = Store(session, str(new_folder()))
    id_stride = 10**9
    store.commit(
        {
            "notes": Replace(
                session.range(0, 1000 * id_stride, id_stride, 1).selectExpr(
                    "id", "md5(string(id)) text"
                )
            )
        }
    )
    for step in range(10):
        dirs_before = set(store.folders("notes"))
        store.commit(
            {"notes": Upsert(table(session, (100 * step * id_stride, "changed")))}
        )
    assert (
        3 < len(dirs_before) == len(store.folders("notes")) < 10
        and len(dirs_before - set(store.folders("notes"))) == 1
    )
    assert store.read("notes").selectExpr(
        "count(*)", "count_if(text = 'changed')"
    ).first() == (1000, 10)

    store.read("notes").explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)
    lookup_df = store.lookup("notes", session.range(1))
    lookup_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (
        values(lookup_df, "text") == ["changed"]
        and len({Path(file).parent for file in lookup_df.inputFiles()}) == 1
    )


def test_upsert_deletes_keys_in_scope_and_empty_append_adds_no_directory(
    spark, store_on
):
    store = store_on()
    lines_df = table(spark, (1, "a")).select("text")
    store.commit(
        {
            "notes": Replace(table(spark, (1, "a"), (2, "b"), (3, "c"))),
            "queue": Append(lines_df, "text"),
        }
    )
    store.commit({"notes": Upsert(table(spark, (1, "z")), ["id"], spark.range(3))})
    store.commit(
        {"notes": Append(table(spark)), "queue": Append(lines_df.limit(0), "text")}
    )
    assert values(store.read("notes"), "id", "text") == [(1, "z"), (3, "c")]
    assert len(store.folders("notes")) == len(store.folders("queue")) == 1


def test_upsert_supports_schema_evolution(spark, store_of):
    store = store_of(
        registry_users=[{"id": user_id, "username": "old"} for user_id in range(5)]
    )
    old_snapshot = store.registry()
    store.commit(
        {
            "registry_users": Upsert(
                spark.createDataFrame(
                    [(1, "new", 7)], "id long, username string, extra int"
                )
            )
        }
    )
    assert values(
        store.read("registry_users").where("id < 2"), "username", "extra"
    ) == [("new", 7), ("old", None)]
    assert values(old_snapshot.registry_users, "username") == ["old"] * 5


def test_upserts_support_different_merge_keys(spark, store_on):
    store = store_on()
    store.commit({"notes": Replace(table(spark, (1, "a"), (1, "b"), (2, "a")))})
    store.commit({"notes": Upsert(table(spark, (2, "b")), ["id", "text"])})
    store.commit({"notes": Upsert(table(spark, (1, "c")))})
    assert values(store.read("notes"), "id", "text") == [(1, "c"), (2, "a"), (2, "b")]


def test_interrupted_commit_is_atomic_and_retryable(spark, store_on):
    store = store_on()
    changes = {
        "one": Append(table(spark, (1, "a"))),
        "two": Append(table(spark, (2, "b"))),
    }
    with stopped_at_commit():
        store.commit(changes)
    restarted = Store(spark, store.root)
    assert not restarted.has("one") and not restarted.has("two")
    restarted.commit(changes)
    assert values(restarted.read("one"), "id") == [1]


def test_conflicting_commit_from_stale_writer_is_rejected(spark, store_on):
    store = store_on()
    stale_writer = Store(spark, store.root)
    store.commit({"position": ProgressMarker(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"position": ProgressMarker(2)})
    assert Store(spark, store.root).mark("position") == 1


def test_disjoint_commits_succeed_and_read_write_conflicts_retry(spark, store_on):
    store = store_on()
    other_writer = Store(spark, store.root)
    observed_values = []
    other_writer.commit({"theirs": ProgressMarker(1)})
    store.commit({"ours": ProgressMarker(1)})

    def copy_marker_with_conflict():
        observed_values.append(store.mark("theirs"))
        if len(observed_values) == 1:
            other_writer.commit({"theirs": ProgressMarker(2)})
        return {"ours": ProgressMarker(observed_values[-1])}

    store.transact(copy_marker_with_conflict)
    assert observed_values == [1, 2] and Store(spark, store.root).mark("ours") == 2


def test_replace_retains_old_data_files(spark, store_on):
    store = store_on()
    store.commit({"notes": Replace(table(spark, (1, "a")))})
    [old_dir] = store.folders("notes")
    store.commit({"notes": Replace(table(spark, (2, "b")))})
    assert values(store.read("notes"), "id") == [2]
    assert Path(urlparse(old_dir).path).exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
            )
        )
        == "hdfs:///shared"
    )
