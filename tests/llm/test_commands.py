import pytest

from boardpulse.llm import token_records, warc
from boardpulse.llm.commands import main
from boardpulse.llm.corpus import read, get_tokenizer_path
from boardpulse.llm.license_templates import STANDARD_TEXTS
from tests.llm.corpora import create_documents_df, generate_text, to_multiset

# Synthetic documents. The second is an exact duplicate of the first.
ROWS = [
    (1, generate_text(1, 60)),
    (2, generate_text(1, 60)),
    (3, generate_text(3, 60)),
    (4, generate_text(4, 60)),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its output directory."""

    def run_command(command, input_path, *options):
        output_dir = str(tmp_path / command)
        assert main([command, input_path, output_dir, *map(str, options)]) == 0
        return output_dir

    return run_command


@pytest.fixture
def stored(tmp_path):
    def write_table(name, df):
        df.coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def documents(spark, stored):
    return stored(
        "documents", create_documents_df(spark, ROWS).select("doc_id", "text")
    )


def test_commands_can_be_chained(spark, run, stored, documents):
    labels_path = stored(
        "labels", spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    )
    benchmark_path = stored(
        "items", spark.createDataFrame(ROWS[2:3], "item_id long, text string")
    )
    model_args = ("--model", get_tokenizer_path("piece_bpe_32k.model"))
    filtered_path = run("filter-quality", documents, "--labels", labels_path)
    decontaminated_path = run(
        "decontaminate",
        run("deduplicate", filtered_path),
        "--benchmark",
        benchmark_path,
    )
    decoded_path = run(
        "decode", run("encode", decontaminated_path, *model_args), *model_args
    )
    shards_df = spark.read.parquet(run("shard", decoded_path, "--shards", 2))
    assert to_multiset(shards_df.select("doc_id", "text")) == to_multiset(
        [ROWS[0], ROWS[3]]
    )


def test_scores_and_records_cover_every_document(spark, run, documents):
    scores_path = run("score", documents, "--train", documents, "--order", 2)
    tokenizer_args = ("--tokenizer", get_tokenizer_path("byte_bpe_50k.json"))
    records_path = run("write-records", documents, *tokenizer_args, "--end-id", 7)
    assert spark.read.parquet(scores_path).filter("score < 0").count() == len(ROWS)
    assert [
        row.ids[-1] for row in token_records.read_records(spark, records_path).collect()
    ] == [7] * 4


def test_scan_licenses_group_vectors_and_archive_commands(
    spark, run, stored, small_sample
):
    license_name, license_text = next(iter(STANDARD_TEXTS.items()))
    file_rows = [(1, "LICENSE", license_text), (2, "src/a.txt", "")]
    files_path = stored(
        "files", spark.createDataFrame(file_rows, ["doc_id", "path", "text"])
    )
    assert to_multiset(
        spark.read.parquet(run("scan-licenses", files_path)).select("license")
    ) == {(license_name,): 2}
    groups_df = spark.read.parquet(
        run("group-vectors", f"{small_sample}/embeddings.parquet")
    )
    assert groups_df.count() == read(spark, small_sample, "embeddings").count()
    records_df = warc.read_records(
        spark, run("archive", f"{small_sample}/pages.parquet")
    )
    assert records_df.count() == read(spark, small_sample, "pages").count()


def test_existing_output_directory_is_not_overwritten(spark, documents, capsys):
    assert main(["deduplicate", documents, documents]) == 1
    assert "exists already" in capsys.readouterr().err
    assert to_multiset(spark.read.parquet(documents)) == to_multiset(ROWS)
