"""Detect each file's license from its own text, falling back to its ancestor directories.

Passages are matched to license templates by the cosine similarity of their sparse TF-IDF vectors.
A file's passages are its header comment (or the entire text of a license file) plus each paragraph
and sentence, so a notice is detected anywhere in the file. The entire text of a license file is
also compared with the full license texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.llm.corpus import text_or_empty
from boardpulse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
    build_standard_templates,
)
from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace, materialize

# IDF smoothing: terms in less than about this fraction of files get similar weights at any corpus size.
RARE_DOC_FREQUENCY = 0.01
# IDF of a term that appears in no file.
_UNSEEN_IDF = 1 + math.log((1 + RARE_DOC_FREQUENCY) / RARE_DOC_FREQUENCY)

_TERM_PATTERN = r"[a-z]++|[0-9]++(?:\.[0-9]++)*+|[^\x00-\xbf -⁯]++"
_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?$"
)
_HEADER_PATTERN = (
    r"\A\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?+)++)"
)
_COPYRIGHT_PATTERN = (
    r"(?:copyright|©)\s*+(?:\(c\)|©|[0-9]{4})(?:(?!all rights)[^\n.])*+"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#/*;%-]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|[.!?]\s"


def _extract_terms(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(_TERM_PATTERN), 0)


def _filter_terms(terms: Column, allowed_terms: Collection[str]) -> Column:
    return F.filter(terms, lambda term: term.isin(sorted(allowed_terms)))


def _build_idf_table(files: DataFrame) -> DataFrame:
    """Compute the smoothed ``idf`` of each ``term`` from the fraction of files that contain it."""
    doc_frequency = F.col("count") / max(files.count(), 1)
    return (
        files.select(
            F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
        )
        .groupBy("term")
        .count()
        .select(
            "term",
            (
                1
                + F.log((1 + RARE_DOC_FREQUENCY) / (doc_frequency + RARE_DOC_FREQUENCY))
            ).alias("idf"),
        )
    )


@dataclass(frozen=True)
class TemplateVectors:
    """L2-normalized TF-IDF vectors of the templates. Their size is independent of the corpus."""

    idf: dict[str, float]
    vectors: list[tuple[LicenseTemplate, dict[str, float]]]

    @classmethod
    def fit(
        cls, idf_table: DataFrame, templates: Sequence[LicenseTemplate]
    ) -> TemplateVectors:
        """Vectorize the templates using the term weights in ``idf_table``."""
        template_counts = [
            Counter(re.findall(_TERM_PATTERN, template.text.lower()))
            for template in templates
        ]
        if not template_counts or not all(template_counts):
            raise ValueError("there must be a template, and each needs a word")
        vocabulary = set().union(*template_counts)
        vocabulary_df = idf_table.sparkSession.createDataFrame(
            pa.table({"term": sorted(vocabulary)})
        )
        corpus_idf = dict(
            idf_table.join(F.broadcast(vocabulary_df), "term", "left_semi").collect()
        )
        idf = {term: corpus_idf.get(term, _UNSEEN_IDF) for term in vocabulary}
        vectors = []
        for template, term_counts in zip(templates, template_counts):
            weights = {
                term: (1 + math.log(count)) * idf[term]
                for term, count in term_counts.items()
            }
            norm = math.hypot(*weights.values())
            vectors.append((template, {term: w / norm for term, w in weights.items()}))
        return cls(idf, vectors)

    def anchors(self, threshold: float) -> set[str]:
        """Return the prefix-filter terms. A passage needs at least one to reach ``threshold``."""
        anchors = set()
        for template, vector in self.vectors:
            # Entire license files bypass the filter, so full-text templates need no anchors.
            if template.whole:
                continue
            remaining_sq_norm = 1.0
            for term in sorted(vector, key=lambda term: (-self.idf[term], term)):
                if remaining_sq_norm < threshold**2 - 1e-9:
                    break
                anchors.add(term)
                remaining_sq_norm -= vector[term] ** 2
        return anchors

    def postings(self) -> pa.Table:
        return pa.Table.from_pylist(
            [
                {
                    "term": term,
                    "template": template_id,
                    "whole": template.whole,
                    "template_weight": w,
                }
                for template_id, (template, vector) in enumerate(self.vectors)
                for term, w in vector.items()
            ]
        )

    def labels(self) -> pa.Table:
        templates = [template for template, _ in self.vectors]
        return pa.table(
            {
                "template": range(len(templates)),
                "license": [template.license for template in templates],
                "rules_out": pa.array(
                    [t.rules_out for t in templates], pa.list_(pa.string())
                ),
            }
        )


def _extract_candidate_passages(
    files: DataFrame, anchors: Collection[str]
) -> DataFrame:
    """Return the ``terms`` of each candidate passage, with their hash as the ``passage`` key."""
    text = F.col("text")
    main_passage = F.when(F.col("is_license_file"), text).otherwise(
        F.regexp_extract(text, _HEADER_PATTERN, 0)
    )
    passages = F.concat(
        F.array(main_passage),
        F.split(text, _PARAGRAPH_BREAK_PATTERN),
        F.split(text, _SENTENCE_BREAK_PATTERN),
    )
    exploded_passages = F.posexplode(F.array_distinct(passages)).alias("pos", "text")
    is_full_text = F.col("is_license_file") & (F.col("pos") == 0)
    return (
        files.filter(
            F.col("is_license_file")
            | (F.size(_filter_terms(_extract_terms(text), anchors)) > 0)
        )
        .withColumn("text", F.regexp_replace(text, _COPYRIGHT_PATTERN, " "))
        .select("file", "is_license_file", exploded_passages)
        .select(
            "file",
            "is_license_file",
            is_full_text.alias("is_whole"),
            _extract_terms(text).alias("terms"),
        )
        .filter(
            F.col("is_whole") | (F.size(_filter_terms(F.col("terms"), anchors)) > 0)
        )
        .withColumn(
            "passage",
            F.md5(F.concat_ws(" ", F.col("is_whole").cast("string"), "terms")),
        )
    )


def _match_templates(
    passages: DataFrame, idf_table: DataFrame, model: TemplateVectors, threshold: float
) -> DataFrame:
    """Find each passage's best template at or above ``threshold``. Duplicates are scored once."""
    spark = passages.sparkSession
    term_counts = (
        passages.dropDuplicates(["passage"])
        .select("passage", "is_whole", F.explode("terms").alias("term"))
        .groupBy("passage", "is_whole", "term")
        .count()
    )
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(_UNSEEN_IDF))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))
    cosine_similarity = F.sum(F.col("weight") * F.col("template_weight")) / F.col(
        "norm"
    )
    return (
        lookup(term_counts, idf_table, ["term"], spread_by="passage")
        .select(
            "passage", "is_whole", "term", weight.alias("weight"), norm.alias("norm")
        )
        .join(F.broadcast(spark.createDataFrame(model.postings())), "term")
        .filter(F.col("is_whole") | ~F.col("whole"))
        .groupBy("passage", "norm", "template", "whole")
        .agg(F.round(cosine_similarity, 9).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .join(F.broadcast(spark.createDataFrame(model.labels())), "template")
        .groupBy("passage")
        .agg(
            F.max(
                F.struct("similarity", "license", "norm", "whole", "rules_out")
            ).alias("best")
        )
        .select("passage", "best.*")
    )


def _get_declared_licenses(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each file's top-ranked match as ``finding`` and all its licenses as ``mentions``."""
    finding = F.struct(
        (F.col("license") != ALL_RIGHTS_RESERVED).alias("grants"),
        F.round(F.col("similarity") * F.col("norm"), 6).alias("evidence"),
        "license",
        "similarity",
        F.col("file.path").alias("found_in"),
    )
    valid_matches = F.filter(
        "matches",
        lambda match: ~(
            match.whole & F.array_contains("ruled_out", match.finding.license)
        ),
    )
    return (
        lookup(
            passages.drop("terms"), matches, ["passage"], spread_by="file", how="inner"
        )
        .groupBy("file", "is_license_file")
        .agg(
            F.collect_set(F.struct(finding.alias("finding"), "whole")).alias("matches"),
            F.flatten(F.collect_set("rules_out")).alias("ruled_out"),
        )
        .select(
            "file",
            "is_license_file",
            F.array_max(valid_matches["finding"]).alias("finding"),
            F.array_distinct(valid_matches["finding"]["license"]).alias("mentions"),
        )
    )


def _directory_segments(path: Column) -> Column:
    """Split a file path into its directory names, starting from the root."""
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    return F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the finding of the nearest recognized license file at or above each ``directory``."""
    directory_licenses = workspace.save(
        declared.filter("is_license_file")
        .groupBy(_directory_segments(F.col("file.path")).alias("ancestor"))
        .agg(F.max("finding").alias("finding"))
    )
    ancestors = (
        workspace.save(directories.dropna().distinct())
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    )
    return (
        lookup(
            ancestors,
            directory_licenses,
            ["ancestor"],
            spread_by="directory",
            how="inner",
        )
        .groupBy("directory")
        .agg(F.max_by("finding", "depth").alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Detect the license of each ``(doc_id, path, text)`` row. Paths must be slash-separated.

    ``origin`` indicates whether ``license`` comes from a ``notice`` in the file, from the file being
    a ``license_file``, or is ``inherited``. ``found_in`` is the path of the matching text and
    ``similarity`` is its cosine similarity. These four columns are null if nothing matches.
    ``mentions`` lists all licenses named in the file itself.

    When a file or directory has several matches, license grants rank above a reservation of rights,
    then the highest evidence score wins, then the last license name in sort order. A full-text match
    is discarded if the file has the title of a closely related license. Null text is treated as
    empty, files without a path inherit nothing, unrecognized license files are skipped during
    inheritance, duplicate rows are preserved, and other columns are ignored.
    """
    path = F.col("path").cast("string")
    files = files.select(
        "doc_id",
        F.struct(
            path.alias("path"), F.xxhash64(text_or_empty()).alias("text_hash")
        ).alias("file"),
        _directory_segments(path).alias("directory"),
        F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
        F.lower(text_or_empty()).alias("text"),
    )
    templates = build_standard_templates() if templates is None else templates
    with Workspace(files.sparkSession) as workspace:
        idf_table = workspace.save(_build_idf_table(files))
        model = TemplateVectors.fit(idf_table, templates)
        passages = workspace.save(
            _extract_candidate_passages(files, model.anchors(threshold))
        )
        matches = workspace.save(
            _match_templates(passages, idf_table, model, threshold)
        )
        declared = workspace.save(_get_declared_licenses(passages, matches))
        file_index = workspace.save(files.select("doc_id", "file", "directory"))
        inherited = workspace.save(
            _resolve_inherited_licenses(
                file_index.select("directory"), declared, workspace
            )
        )
        joined = lookup(file_index, declared, ["file"], spread_by="doc_id")
        joined = lookup(
            joined, inherited, ["directory"], spread_by="file", skewed_like=file_index
        )
        finding = F.coalesce("finding", "inherited")
        origin = (
            F.when(F.col("is_license_file"), "license_file")
            .when(F.col("finding").isNotNull(), "notice")
            .when(F.col("inherited").isNotNull(), "inherited")
        )
        return materialize(
            joined.select(
                "doc_id",
                "file.path",
                finding["license"].alias("license"),
                origin.alias("origin"),
                finding["found_in"].alias("found_in"),
                finding["similarity"].alias("similarity"),
                F.sort_array(F.coalesce("mentions", F.array())).alias("mentions"),
            )
        )
