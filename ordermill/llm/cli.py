"""CLI for the corpus operators: ``python -m ordermill.llm <command> INPUT OUTPUT``.

Every command reads Parquet and writes to a new folder. Its keyword-only parameters become CLI
options, and DataFrame parameters are passed as Parquet paths.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import Parameter, getdoc, signature

from pyspark.sql import DataFrame

from ordermill.llm import (
    decontamination,
    language_id,
    license_scan,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    warc,
)
from ordermill.llm.text_classifier import train_classifier
from ordermill.llm.tokenization import Vocabulary
from ordermill.session import job_session
from ordermill.storage import scratch_scope


def classify_quality(
    docs: DataFrame,
    output: str,
    *,
    labels: DataFrame,
    url: str = "url",
    threshold: float = 0.5,
) -> None:
    """Add a quality score and prediction based on the text and a URL column's host and path."""
    classifier = train_classifier(docs, labels)
    site = quality_classifier.parse_site(url)
    quality_classifier.classify_quality(
        docs, classifier, site, threshold
    ).write.parquet(output)


def apply_quality_rules(
    docs: DataFrame,
    output: str,
    *,
    host: str = "source",
    line_documents: int = quality_rules.QualityLimits.line_documents,
) -> None:
    """Add the text without per-host boilerplate lines, quality metrics and a pass/fail result."""
    limits = quality_rules.QualityLimits(line_documents=line_documents)
    quality_rules.apply_quality_rules(docs, host, limits).write.parquet(output)


def identify_languages(docs: DataFrame, output: str, *, examples: DataFrame) -> None:
    """Add a predicted language and score, training on examples with text and lang columns."""
    profiles = language_id.learn_profiles(examples)
    language_id.identify_languages(docs, profiles).write.parquet(output)


def scan_licenses(
    docs: DataFrame, output: str, *, chars_per_edit: int = license_scan.CHARS_PER_EDIT
) -> None:
    """Add the license notices found in each text by fuzzy matching."""
    license_scan.scan_licenses(docs, chars_per_edit=chars_per_edit).write.parquet(
        output
    )


def drop_near_duplicates(
    docs: DataFrame, output: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> None:
    """Keep one document from each cluster of near duplicates."""
    simhash.drop_near_duplicates(docs, max_distance=max_distance).write.parquet(output)


def drop_repeated_passages(
    docs: DataFrame,
    output: str,
    *,
    min_words: int = substring_dedup.PassageRules.min_words,
) -> None:
    """Remove passages that appear in an earlier document, and drop fully duplicated documents."""
    rules = substring_dedup.PassageRules(min_words=min_words)
    substring_dedup.drop_repeated_passages(docs, rules).write.parquet(output)


def drop_contaminated(
    docs: DataFrame,
    output: str,
    *,
    benchmark: DataFrame,
    window_words: int = decontamination.WINDOW_WORDS,
) -> None:
    """Drop the documents that share a window of words with a benchmark item."""
    decontamination.drop_contaminated(docs, benchmark, window_words).write.parquet(
        output
    )


def pack_sequences(
    docs: DataFrame,
    output: str,
    *,
    tokenizer: str,
    end_id: int,
    pad_id: int = 0,
    window: int = packing.CONTEXT_WINDOW,
) -> None:
    """Tokenize the texts using a tokenizer file and pack them into padded training sequences."""
    pieces = packing.packed_pieces(docs, Vocabulary(tokenizer, end_id), window)
    packing.build_training_sequences(pieces, window, pad_id).write.parquet(output)


def write_shards(
    docs: DataFrame, output: str, *, shards: int = sharding.SHARDS, slack: float = 0.0
) -> None:
    """Write the documents to shards using consistent hashing with bounded loads."""
    sharding.write_shards(docs, sharding.Ring(shards), output, slack)


def write_warc(
    pages: DataFrame, output: str, *, file_bytes: int = warc.ArchiveLayout.file_bytes
) -> None:
    """Write pages with page_id, url and html columns as WARC files with a manifest."""
    warc.write_warc(pages, output, warc.ArchiveLayout(file_bytes=file_bytes))


COMMANDS = (
    classify_quality,
    apply_quality_rules,
    identify_languages,
    scan_licenses,
    drop_near_duplicates,
    drop_repeated_passages,
    drop_contaminated,
    pack_sequences,
    write_shards,
    write_warc,
)


def build_parser() -> ArgumentParser:
    """Build an argument parser with a subcommand for each function in ``COMMANDS``."""
    parser = ArgumentParser(
        "python -m ordermill.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in COMMANDS:
        name = handler.__name__.replace("_", "-")
        description = getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder")
        for parameter in signature(handler).parameters.values():
            if parameter.kind is Parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **_option_kwargs(parameter)
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Its options are parsed before Spark starts."""
    options = vars(build_parser().parse_args(argv))
    handler, source, output = (options.pop(key) for key in ("run", "input", "output"))
    with job_session(handler.__name__, [source]) as spark, scratch_scope(spark):
        tables = {
            name: spark.read.parquet(path)
            for name, path in options.items()
            if handler.__annotations__[name] is DataFrame
        }
        handler(spark.read.parquet(source), output, **(options | tables))


def _option_kwargs(parameter: Parameter) -> dict[str, object]:
    if parameter.annotation is DataFrame:
        return {"required": True, "metavar": "PARQUET"}
    if parameter.default is Parameter.empty:
        return {"required": True, "type": parameter.annotation}
    help_text = f"default: {parameter.default}"
    return {
        "default": parameter.default,
        "type": parameter.annotation,
        "help": help_text,
    }
