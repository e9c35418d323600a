"""Tests for the shard store, run finalization, artifact publishing and upload quarantine."""

import json
from pathlib import Path

import pytest

from martworks.jobs.artifacts import ArtifactStore, InvalidArtifactError
from martworks.jobs.quarantine import Quarantine
from martworks.jobs.run_records import RunNotFoundError, RunResultStore, ShardStore
from martworks.operators.runs import artifacts, documents, reports
from martworks.operators.runs.shards import object_key, with_upload_errors
from martworks.sources.tables import read_table
from tests.builders import NOON, fail_on_read, explain_plan, result, table, make_upload
from tests.compare import assert_rows

SPECIAL_CHARS_RUN_ID = "back/fill ~50%*+ü"


def _read_document(result_store: RunResultStore, run_id: str) -> dict:
    return json.loads(
        "".join(part.text for part in result_store.document("p", run_id).collect())
    )


def _artifact_files(root: Path, encoded_project: str, document: str) -> list[Path]:
    """List the part files of a document's latest version by path, as an external reader would."""
    return sorted(
        max((root / f"project={encoded_project}/document={document}").iterdir()).glob(
            "part-*"
        )
    )


def _read_artifact(root: Path, encoded_project: str, document: str) -> dict:
    return json.loads(
        b"".join(map(Path.read_bytes, _artifact_files(root, encoded_project, document)))
    )


@pytest.fixture
def shards(spark, tmp_path) -> ShardStore:
    store = ShardStore(spark, str(tmp_path / "shards"))
    uploads = [
        make_upload(
            1,
            SPECIAL_CHARS_RUN_ID,
            "b",
            result("m2", execution_time=2, extra={"rows": [1, None]}),
        ),
        make_upload(
            2,
            SPECIAL_CHARS_RUN_ID,
            "a",
            result("m1", execution_time=0.5),
            result("m1", execution_time="9"),
        ),
        make_upload(3, "broken", "a", result("m1", "error")),
    ]
    store.put(table(spark, "run_shards", *uploads))
    return store


def test_object_key_percent_encodes_run_id(shards):
    keys = shards.read_run("p", SPECIAL_CHARS_RUN_ID).select(object_key())
    prefix = "p/_runs/back%2Ffill%20~50%25%2A%2B%C3%BC/run_results"
    assert_rows(keys, [(f"{prefix}/a.json",), (f"{prefix}/b.json",)])


def test_put_upserts_latest_upload_per_shard(spark, shards):
    uploads = table(
        spark,
        "run_shards",
        make_upload(4, "broken", "a", body=None),
        make_upload(0, SPECIAL_CHARS_RUN_ID, "a"),
    )
    for _ in range(2):
        shards.put(uploads)
        assert_rows(shards.read().select("upload_id"), [(1,), (2,), (4,)])


def test_read_run_pushes_down_key_filters(spark, shards):
    shards.put(table(spark, "run_shards", make_upload(4, "broken", "a")))
    assert "EqualTo(project,p), EqualTo(run_id,broken)" in explain_plan(
        shards.read_run("p", "broken")
    )


def test_finalize_raises_for_run_without_shards(spark, shards, tmp_path):
    with pytest.raises(RunNotFoundError):
        RunResultStore(spark, str(tmp_path / "results")).finalize(
            shards, ("p", "unknown")
        )


def test_finalize_writes_one_document_and_removes_only_finalized_shards(
    spark, shards, tmp_path
):
    result_store = RunResultStore(spark, str(tmp_path / "results"))
    result_store.finalize(shards)

    document = _read_document(result_store, SPECIAL_CHARS_RUN_ID)
    assert_rows(
        result_store.parts().select("run_id").distinct(), [(SPECIAL_CHARS_RUN_ID,)]
    )
    assert (document["metadata"], document["args"]) == ({"invocation_id": "i2"}, {})
    assert document["elapsed_time"] == 2.5
    assert document["results"] == [
        result("m1", execution_time=0.5),
        result("m1", execution_time="9"),
        result("m2", execution_time=2, extra={"rows": [1, None]}),
    ]
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "shards/data")
    )
    assert_rows(on_disk_df.select("run_id"), [("broken",)])


def test_finalize_recovers_from_failure_before_shard_cleanup(
    spark, shards, tmp_path, monkeypatch
):
    location = str(tmp_path / "results")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(shards, "remove", lambda _: 1 / 0)
        RunResultStore(spark, location).finalize(shards)
    assert shards.read().count() == 3

    result_store = RunResultStore(spark, location)
    for _ in range(2):
        result_store.finalize(shards)
        assert_rows(
            documents.build_finalization_report(result_store.parts(), shards.read()),
            [
                ("p", SPECIAL_CHARS_RUN_ID, "published", 3, 2.5, "i2", 0),
                ("p", "broken", "blocked", None, None, None, 1),
            ],
        )


def test_shards_are_retained_if_document_write_fails(spark, shards, tmp_path):
    (tmp_path / "results").write_text("a file where a folder is needed")
    with pytest.raises(Exception, match="results"):
        RunResultStore(spark, str(tmp_path / "results")).finalize(shards)
    assert shards.read().count() == 3


def test_late_shards_are_merged_and_retry_replaces_only_its_own_task(
    spark, shards, tmp_path
):
    def finalize_and_get_ids(*late_uploads: dict) -> list[str]:
        shard_store = ShardStore(spark, str(tmp_path / "shards"))
        result_store = RunResultStore(spark, str(tmp_path / "results"))
        shard_store.put(table(spark, "run_shards", *late_uploads))
        result_store.finalize(shard_store)
        return [
            item["unique_id"]
            for item in _read_document(result_store, SPECIAL_CHARS_RUN_ID)["results"]
        ]

    assert finalize_and_get_ids() == ["m1", "m1", "m2"]
    assert finalize_and_get_ids(
        make_upload(0, SPECIAL_CHARS_RUN_ID, "c", result("late"))
    ) == ["m1", "m1", "m2", "late"]
    retry = make_upload(5, SPECIAL_CHARS_RUN_ID, "a")
    stale = make_upload(-1, SPECIAL_CHARS_RUN_ID, "b", result("old", "error"))
    assert finalize_and_get_ids(retry, stale) == ["m2", "late"]
    assert finalize_and_get_ids(
        make_upload(6, SPECIAL_CHARS_RUN_ID, "A", result("first", "error"))
    ) == ["m2", "late"]
    assert finalize_and_get_ids(
        make_upload(7, SPECIAL_CHARS_RUN_ID, "A", result("first"))
    ) == ["first", "m2", "late"]

    document = _read_document(
        RunResultStore(spark, str(tmp_path / "results")), SPECIAL_CHARS_RUN_ID
    )
    assert (document["metadata"], document["elapsed_time"]) == (
        {"invocation_id": "i7"},
        2,
    )
    assert_rows(shards.read().select("run_id"), [("broken",)])
    assert shards.unused_folders()


@pytest.mark.parametrize("size", [3, 50_000])
def test_document_written_by_multiple_tasks_is_a_single_json_value(
    spark, tmp_path, size
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"m{number:05}" for number in range(size)]
    shard_size = 1 + size // 100
    offsets = range(0, size, shard_size)
    uploads = [
        make_upload(n, "r", names[n], *map(result, names[n : n + shard_size]))
        for n in offsets
    ]
    uploads_df = table(session, "run_shards", *uploads)
    nodes = table(
        session, "manifest_nodes", *({"unique_id": n, "project": "p"} for n in names)
    )

    shard_store = ShardStore(session, f"{tmp_path}/s")
    result_store = RunResultStore(session, f"{tmp_path}/r")
    shard_store.put(uploads_df)
    result_store.finalize(shard_store)
    assert _read_document(result_store, "r")["results"] == list(map(result, names))
    assert len(result_store.parts().inputFiles()) > 1

    root = tmp_path / "artifacts"
    ArtifactStore(session, str(root)).publish(
        uploads_df, nodes, table(session, "catalog_crawls")
    )
    assert _read_artifact(root, "p", "run_results.json") == _read_document(
        result_store, "r"
    )
    assert [
        node["unique_id"]
        for node in _read_artifact(root, "p", "manifest.json")["nodes"]
    ] == names
    assert _read_artifact(root, "p", "catalog.json")["nodes"] == []
    assert len(_artifact_files(root, "p", "manifest.json")) > 1


def test_artifacts_are_replaced_atomically_per_project(spark, tmp_path):
    node = {
        "unique_id": "m",
        "project": "p",
        "kind": "model",
        "fqn": "db.T",
        "tags": [None, "x"],
    }
    listing = {
        "listing_id": 1,
        "service": "s",
        "crawled_at": NOON,
        "fqn": "DB.t",
        "kind": "table",
    }
    nodes = table(spark, "manifest_nodes", node)
    crawls = table(
        spark, "catalog_crawls", listing | {"column_list": [("id", "int"), None]}
    )
    store = ArtifactStore(spark, str(tmp_path))
    initial_uploads = [
        make_upload(1, "old", "a", result("m")),
        make_upload(2, "other", "a", None, project="q/ü ~"),
    ]
    store.publish(table(spark, "run_shards", *initial_uploads), nodes, crawls)

    new_uploads = table(
        spark,
        "run_shards",
        make_upload(3, "new", "a", result("m"), result("m", "skipped")),
    )
    with pytest.raises(Exception, match="made up for the test"):
        store.publish(new_uploads, nodes, fail_on_read(crawls))
    assert {
        _read_artifact(tmp_path, "p", name)["run_id"] for name in artifacts.DOCUMENTS
    } == {"old"}

    store.publish(new_uploads, nodes, crawls)
    assert {
        _read_artifact(tmp_path, "p", name)["run_id"] for name in artifacts.DOCUMENTS
    } == {"new"}
    assert _read_artifact(tmp_path, "q~2F~C3~BC~20~7E", "run_results.json")[
        "results"
    ] == [None]
    assert store.unused_folders().count() == 3
    contents = store.read()
    report = artifacts.build_artifact_report(contents)
    assert_rows(report, [("p", "new", 2, 1, 1, 2), ("q/ü ~", "other", 1, 0, 0, 0)])
    published_nodes = artifacts.extract_published_nodes(contents).select(
        *nodes.columns, "result.status"
    )
    assert_rows(published_nodes, [(*nodes.first(), "skipped")])


def test_read_raises_on_empty_or_corrupt_artifact(spark, tmp_path):
    store = ArtifactStore(spark, str(tmp_path))
    uploads = table(
        spark, "run_shards", make_upload(1, "r", "a", result("m1"), result("m2"))
    )
    store.publish(
        uploads, table(spark, "manifest_nodes"), table(spark, "catalog_crawls")
    )
    (file,) = _artifact_files(tmp_path, "p", "run_results.json")
    file.with_name(f".{file.name}.crc").unlink()
    header, first, second, footer = file.read_text().splitlines()
    # Intentionally corrupt the file.
    for lines in (
        [],
        [header, first, footer],
        [header, first, second],
        [header, first[:-2], second, footer],
    ):
        file.write_text("\n".join(lines))
        with pytest.raises(InvalidArtifactError, match="run_results.json of 'p'"):
            store.read()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_many_small_documents_are_read_by_few_tasks(spark, tmp_path, is_mounted):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./away", tmp_path.as_uri()
    )
    store = ArtifactStore(
        session, f"{tmp_path if is_mounted else 'viewfs://far/away'}/a b"
    )
    projects = [f"p/{number}" for number in range(12)]
    uploads = [
        make_upload(n, "r", "a", result("m"), project=name)
        for n, name in enumerate(projects)
    ]
    nodes = table(session, "manifest_nodes")
    crawls = table(session, "catalog_crawls")
    store.publish(table(session, "run_shards", *uploads), nodes, crawls)

    contents = store.read()
    assert len(contents.inputFiles()) <= 2
    assert_rows(
        artifacts.build_artifact_report(contents),
        [(name, "r", 1, 0, 0, 0) for name in projects],
    )


def test_read_raises_on_checksum_mismatch_even_if_json_is_valid(spark, tmp_path):
    store = ArtifactStore(spark, str(tmp_path))
    uploads = table(spark, "run_shards", make_upload(1, "r", "a", result("m1")))
    store.publish(
        uploads, table(spark, "manifest_nodes"), table(spark, "catalog_crawls")
    )
    (file,) = _artifact_files(tmp_path, "p", "run_results.json")
    # Intentionally corrupt the file.
    file.write_text(file.read_text().replace("m1", "m2"))
    with pytest.raises(InvalidArtifactError, match="run_results.json of 'p'"):
        store.read()


def test_error_results_with_duplicate_keys_or_huge_strings_are_parsed_and_block_run(
    spark,
):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    duplicate_key_body = '{"metadata": {}, "args": {}, "results": [{"status": "pass", "status": "error"}]}'
    huge_upload = make_upload(
        2, "huge", "a", result("m", "error", message="x" * 21_000_000)
    )
    uploads = table(
        spark,
        "run_shards",
        make_upload(1, "repeated", "a", body=duplicate_key_body),
        huge_upload,
    )
    merged_df = reports.merge_results(uploads).selectExpr(
        "run_id", "status", "length(message)"
    )
    assert_rows(merged_df, [("repeated", "error", None), ("huge", "error", 21_000_000)])
    outcomes = documents.classify_runs(documents.prepare_shards_for_merge(uploads))
    assert_rows(outcomes.select("outcome"), [("blocked",)] * 2)


def test_valid_json_exceeding_recursion_limit_fails_job(spark):
    uploads = table(
        spark, "run_shards", make_upload(1, "r", "a", body="[" * 10**5 + "]" * 10**5)
    )
    with pytest.raises(Exception, match="RecursionError"):
        with_upload_errors(uploads).collect()


def test_truncated_body_with_deep_nesting_or_long_numbers_is_quarantined(spark):
    # Intentionally malformed JSON.
    bodies = [
        "[" * 10**5,
        "[" * 10**5 + '"' + "]" * 10**5,
        '{"results": [' + "1" * 5000,
    ]
    uploads = table(
        spark, "run_shards", *(make_upload(1, "r", "t", body=body) for body in bodies)
    )
    assert_rows(
        with_upload_errors(uploads).select("reason"), [("not_json",)] * len(bodies)
    )


def test_body_must_be_a_single_complete_json_value(spark):
    # Intentionally malformed JSON.
    bodies = [
        "{} x",
        "{}{}",
        "{}]",
        "{},1",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": "b',
        " ",
        "[1",
        "NaN",
    ]
    uploads = table(
        spark, "run_shards", *(make_upload(1, "r", "t", body=body) for body in bodies)
    )
    assert_rows(
        with_upload_errors(uploads).select("reason"), [("not_json",)] * len(bodies)
    )


def test_every_upload_is_either_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    uploads = read_table(spark, awkward_dir, "run_shards")
    quarantine = Quarantine(spark, str(tmp_path), "reason")
    quarantine.add(with_upload_errors(uploads))
    accepted_df = quarantine.accepted()
    quarantined_df = quarantine.quarantined()
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert_rows(accepted_df.union(quarantined_df.drop("reason")), uploads.collect())
