"""Detect the license of every file in a set of repositories, using only Spark SQL functions.

License files and in-file legal notices are matched against templates by cosine similarity of sparse TF-IDF vectors
over word unigrams and bigrams. A file without its own notice inherits from the nearest enclosing directory that has a
license file. Only notices and paths are shuffled, and each distinct notice is scored once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.rows import (
    create_literal_df,
    record,
    with_columns_evaluated_once,
)
from starloom.llm.license_texts import ALL_RIGHTS_RESERVED, standard_templates
from starloom.llm.texts import digest, sanitize_text
from starloom.operators.joins import lookup
from starloom.schema import BIGINT, STRING, columns
from starloom.sources.scratch import ScratchSpace, materialize

# Reported for a license file that matches no template.
UNRECOGNISED = "NOASSERTION"

# A line counts as legal text if it contains one of these keywords after lowercasing.
_LICENSE_KEYWORDS = (
    *("license", "licence", "copyright", "rights reserved", "public domain"),
    *("permission", "distribute", "redistribution", "warrant", "released under"),
)
_LEGAL_LINE_PATTERN = rf"[^\n]*(?:{'|'.join(_LICENSE_KEYWORDS)})[^\n]*"

# A header is a sequence of legal lines, anywhere in the file, with gaps of at most three other lines.
_HEADER_PATTERN = (
    rf"(?dm)^{_LEGAL_LINE_PATTERN}(?:\n(?:[^\n]*+\n){{0,3}}?{_LEGAL_LINE_PATTERN})*+"
)
_LICENSE_FILE_PATTERN = r"(?i)\A(?:(?:un)?licen[sc]e|copying)(?:[-_][^.]*+(?:\.[0-9]++)*+)?(?:\.(?:txt|md|rst|lesser|lib))?\z"
_WORD_PATTERN = r"\p{L}+|[0-9]++(?:\.[0-9]++)?"


def scan_licenses(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return the `license` and supporting evidence for each file (`doc_id`, `repository`, `path`, `text`).

    `basis` is `header`, `license_file` or `inherited`, `similarity` is the cosine similarity, and `licensed_by` is
    the path of the file that matched. All four columns are null if no license applies. `templates` holds (license id,
    text) pairs and defaults to those in `license_texts`. An unrecognised license file is reported as `NOASSERTION`
    and still overrides license files in parent directories.

    If a file or directory has several matches, a license grant takes precedence over "All rights reserved", then the
    match with more matching text wins, then the last license by name. A null text or repository is treated as an empty
    string. A file with a null path neither inherits a license nor passes one on. All rows are preserved regardless of
    id, and other columns are ignored.
    """
    spark = files.sparkSession
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
        F.lit(False),
    )
    lowercased = with_columns_evaluated_once(
        files.select("doc_id", "repository", "path", "text"),
        {"lowered": F.lower(sanitize_text())},
    )
    files = materialize(
        lowercased.select(
            *("doc_id", "repository", "path"),
            F.concat(
                F.array(sanitize_text("repository")),
                F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
            ),
            is_license_file,
            _extract_passages(F.col("lowered"), is_license_file),
        ).toDF(
            "doc_id", "repository", "path", "directory", "is_license_file", "passages"
        )
    ).withColumn(
        "wording", F.when(F.size("passages") > 0, digest(F.to_json("passages")))
    )

    with ScratchSpace(spark) as scratch:
        index = scratch.keep(
            _build_template_index(
                spark, standard_templates() if templates is None else templates
            )
        )
        matches = materialize(_find_best_matches(files, index, min_similarity))
    candidates = lookup(files.where(F.isnotnull("wording")), matches, "wording")
    fallback = record(
        grants=False,
        evidence=0.0,
        license=UNRECOGNISED,
        similarity=F.lit(None).cast("double"),
    )
    file_match = F.coalesce(
        "match", F.when(F.col("is_license_file"), fallback)
    ).withField("licensed_by", F.col("path"))
    candidates = candidates.withColumn("own", file_match)

    inherited = _resolve_inherited_licenses(
        files.select("directory"), candidates.where("is_license_file")
    )
    files = candidates.unionByName(
        files.where(F.isnull("wording")), allowMissingColumns=True
    )
    basis = F.when(F.col("is_license_file"), "license_file").when(
        F.isnotnull("own"), "header"
    )
    effective_match = F.coalesce("own", "inherited")
    return lookup(files, inherited, "directory").select(
        *("doc_id", "repository", "path"),
        *(
            effective_match[name].alias(name)
            for name in ("license", "similarity", "licensed_by")
        ),
        basis.when(F.isnotnull("inherited"), "inherited").alias("basis"),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the passages to match against templates: headers, legal lines and the full text of a license file."""
    has_keyword = F.greatest(*(text.contains(keyword) for keyword in _LICENSE_KEYWORDS))
    notices = F.concat(
        *(
            F.regexp_extract_all(text, F.lit(pattern), 0)
            for pattern in (_HEADER_PATTERN, f"(?dm)^{_LEGAL_LINE_PATTERN}")
        )
    )
    full_text = F.when(is_license_file, F.array(text)).otherwise(F.array())
    return F.array_union(full_text, F.when(has_keyword, notices).otherwise(F.array()))


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency, 1 + log(count), of every unigram and bigram in each `passage`."""
    words = F.col("words")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    normalized = F.replace(F.lower("passage"), F.lit("licence"), F.lit("license"))
    return (
        with_columns_evaluated_once(
            passages,
            {"words": F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0)},
        )
        .select(
            *keys, F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("frequency"))
    )


def _build_template_index(
    spark: SparkSession, templates: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each `term`, its `idf` across licenses and its `postings`.

    The postings hold the term's weight in each template's L2-normalized TF-IDF vector.
    """
    templates = sorted(set(templates))
    rows = (
        {"template": idx, "license": name, "passage": text}
        for idx, (name, text) in enumerate(templates)
    )
    passages = create_literal_df(
        spark, rows, columns(template=BIGINT, license=STRING, passage=STRING)
    )
    licenses_per_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weight = F.col("frequency") * F.col("idf")
    return (
        _term_frequencies(passages, "template", "license")
        .withColumn(
            "idf", 1 + F.log(len({name for name, _ in templates}) / licenses_per_term)
        )
        .withColumn(
            "weight",
            weight
            / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _find_best_matches(
    files: DataFrame, template_index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `match` for each distinct `wording`. Terms found in no template get the minimum IDF of 1."""
    passages = files.select("wording", F.explode("passages").alias("passage"))
    passages = passages.withColumn("passage_key", digest(F.col("passage")))
    terms = _term_frequencies(passages.drop("wording").distinct(), "passage_key")

    # Safe to broadcast: the templates are fixed for the job, so the index does not grow with the data.
    terms = terms.join(F.broadcast(template_index), "term", "left")
    terms = terms.withColumn(
        "own_weight", F.col("frequency") * F.coalesce("idf", F.lit(1.0))
    )
    terms = terms.withColumn(
        "length",
        F.sqrt(F.sum(F.col("own_weight") ** 2).over(Window.partitionBy("passage_key"))),
    )
    dot_product = F.sum(F.col("own_weight") * F.col("weight"))
    nearest_templates = (
        terms.select("passage_key", "own_weight", "length", F.inline("postings"))
        .groupBy("passage_key", "template", "license")
        .agg(
            F.round(dot_product / F.max("length"), 9).alias("similarity"),
            F.round(dot_product, 6).alias("evidence"),
        )
        .where(F.col("similarity") >= min_similarity)
        .groupBy("passage_key")
        .agg(F.max(F.struct("similarity", "license", "evidence")).alias("nearest"))
        .select("passage_key", "nearest.*")
    )
    match = F.struct(
        (F.col("license") != ALL_RIGHTS_RESERVED).alias("grants"),
        "evidence",
        "license",
        "similarity",
    )
    matched = lookup(
        passages.drop("passage").distinct(), nearest_templates, "passage_key", "inner"
    )
    return matched.groupBy("wording").agg(F.max(match).alias("match"))


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each directory's `inherited` license. A directory is an array of its repository and path segments."""
    licensed_dirs = license_files.groupBy(F.col("directory").alias("ancestor")).agg(
        F.max("own").alias("inherited")
    )
    ancestors = F.transform(
        "directory", lambda _, depth: F.slice("directory", 1, depth + 1)
    )
    dir_ancestors = (
        directories.dropna()
        .distinct()
        .select("directory", F.explode(ancestors).alias("ancestor"))
    )
    nearest_license = F.max_by("inherited", F.size("ancestor")).alias("inherited")
    return (
        lookup(dir_ancestors, licensed_dirs, "ancestor", "inner")
        .groupBy("directory")
        .agg(nearest_license)
    )
