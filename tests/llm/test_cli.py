"""Test that every operator runs from the CLI and respects its options."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from ordermill.llm.cli import main
from ordermill.llm.tokenization import word_vocabulary
from ordermill.llm.warc import read_warc
from tests.llm.corpora import index_by_id, random_text
from tests.support import assert_rows_equal, collect_records, write_exports

FOOTER = f"{random_text('footer', 30)} under the MIT License"
TEXTS = [
    f"{random_text(0, 60)}\n{FOOTER}",
    f"{random_text(1, 60)}\n{FOOTER}",
    "# $ 1 " * 5,
    "# $ 1 " * 5,
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    ids = range(len(TEXTS))
    urls = [f"https://example.org/notes/{i}" for i in range(len(TEXTS))]
    return write_exports(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.table(
            {"doc_id": ids, "text": TEXTS, "url": urls, "site": ["example"] * 4}
        ),
        pages=pa.table({"page_id": ids, "url": urls, "html": TEXTS}),
        labels=pa.table({"doc_id": [0, 2], "quality": [1, 0]}),
        examples=pa.table(
            {
                "text": [random_text(2, 500), random_text(3, 500, "qvwxyz")],
                "lang": ["a", "q"],
            }
        ),
        benchmark=pa.table(
            {
                "item_id": [1],
                "text": [f"{random_text(1, 8)} {random_text('answer', 8)}"],
            }
        ),
    )


@pytest.fixture
def run(spark, tables, tmp_path):
    def run_command(name: str, *options: str):
        main([name, f"{tables}/documents.parquet", str(tmp_path / "result"), *options])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_classify_quality_generalizes_to_similar_unlabelled_documents(run, tables):
    classified = run("classify-quality", "--labels", f"{tables}/labels.parquet")
    assert_rows_equal(classified.filter("kept").select("doc_id"), [(0,), (1,)])


def test_apply_quality_rules_drops_lines_above_document_frequency_limit(run):
    cleaned = index_by_id(
        run("apply-quality-rules", "--host", "site", "--line-documents", "1")
    )
    assert cleaned[1]["clean_text"] == random_text(1, 60)


def test_identify_languages_trains_on_examples(run, tables):
    result = run("identify-languages", "--examples", f"{tables}/examples.parquet")
    assert_rows_equal(
        result.select("doc_id", "lang_pred"), enumerate(["a", "a", "und", "und"])
    )


def test_scan_licenses_lists_licenses_and_does_not_overwrite_output(run):
    scanned = run("scan-licenses")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("scan-licenses")
    assert_rows_equal(
        scanned.select("doc_id", "licenses"), enumerate([["mit"], ["mit"], [], []])
    )


def test_drop_near_duplicates_keeps_one_copy(run):
    assert set(index_by_id(run("drop-near-duplicates"))) == {0, 1, 2}


def test_drop_repeated_passages_respects_min_words(run):
    deduplicated = index_by_id(run("drop-repeated-passages", "--min-words", "30"))
    assert (deduplicated[0]["text"], deduplicated[1]["text"]) == (
        TEXTS[0],
        f"{random_text(1, 60)}\n",
    )


def test_drop_contaminated_respects_window_words(run, tables):
    options = "--benchmark", f"{tables}/benchmark.parquet", "--window-words", "8"
    assert set(index_by_id(run("drop-contaminated", *options))) == {0, 2, 3}


def test_pack_sequences_respects_window_size(run):
    options = "--tokenizer", word_vocabulary().path, "--end-id", "1", "--window", "32"
    sequences = collect_records(run("pack-sequences", *options))
    assert {len(seq["ids"]) for seq in sequences} == {4 * 32}
    assert {piece["doc_id"] for seq in sequences for piece in seq["pieces"]} == {
        0,
        1,
        2,
        3,
    }


def test_write_shards_distributes_rows_evenly(run):
    rows = collect_records(run("write-shards", "--shards", "2"))
    assert Counter(row["shard"] for row in rows) == {0: 2, 1: 2}


def test_write_warc_rolls_over_at_file_size_limit(spark, tables, tmp_path):
    archive = str(tmp_path / "archive")
    main(["write-warc", f"{tables}/pages.parquet", archive, "--file-bytes", "1"])
    records = index_by_id(read_warc(spark, archive), "page_id")
    assert [records[i]["payload"].decode() for i in range(4)] == TEXTS
    assert len({record["file"] for record in records.values()}) == 4


def test_rejects_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["drop-contaminated", "documents", "clean"])
    assert "required: --benchmark" in capsys.readouterr().err
