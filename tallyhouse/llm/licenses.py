"""Detect the license of each file in a set of source trees, using only built-in Spark functions.

License files, and license notices in any file, are matched against templates by the cosine
similarity of their TF-IDF vectors over unigrams and bigrams. A file without a notice inherits the
license of the nearest ancestor directory that contains a license file.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    log,
    log2,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyhouse.llm.support.columns import let, sanitize_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

MIN_SIMILARITY = 0.5
UNRECOGNIZED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 16 << 20
MIN_PREFIX_LENGTH = 64
LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
# A notice is a block of lines with these keywords, optionally separated by comment or blank lines.
_KEYWORD_PATTERN = r"(?i:licen[cs]|copyright|rights reserved|permission|warrant|redistribut|public domain)"
_KEYWORD_LINE_PATTERN = rf"(?=[^\n]*?{_KEYWORD_PATTERN})[^\n]*+"
_COMMENT_OR_BLANK_PATTERN = r"[ \t\r]*+(?:(?:[#*;%]|//|/\*|--)[^\n]*+|(?=\n))"
NOTICE_PATTERN = rf"(?<![^\n]){_KEYWORD_LINE_PATTERN}(?:(?:\n{_COMMENT_OR_BLANK_PATTERN}){{0,8}}?\n{_KEYWORD_LINE_PATTERN})*+"
_FILE_COLUMNS = ["file", "repo", "path"]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `repo`, `path`, `license`, `similarity`, `license_path` and `evidence` for each file.

    `files` has `repo`, a slash-separated `path` and `text`. `templates` holds (license, text)
    pairs. `evidence` is `header` for a notice anywhere in the file, `license_file` for a license
    file itself, `inherited` or `none`. `license_path` is the file that contains the license text.

    License files often mention or quote other licenses, so a match at the start of the file takes
    precedence. A license file that matches no template is `NOASSERTION` and still overrides parent
    directories. If a file has several matches, or a directory several license files, the most
    similar is chosen, with ties broken by name. Null or empty text has no notice. A file with a
    null repo or path is classified by its own text only. Duplicate rows each produce a result.
    """
    files = files.select(
        xxhash64("repo", isnull("path"), "path", "text").alias("file"),
        "repo",
        "path",
        sanitize_text().alias("text"),
    )
    matches = find_best_matches(_extract_passages(files), templates, min_similarity)
    scanned = materialize(files.select(_FILE_COLUMNS).join(matches, "file", "left"))
    is_license_file = _is_license_file()
    finding = struct(
        coalesce("license", lit(UNRECOGNIZED)).alias("license"),
        col("similarity"),
        col("path").alias("license_path"),
    )
    scanned = scanned.withColumn(
        "finding", when(is_license_file | isnotnull("license"), finding)
    )
    declared = scanned.filter(isnotnull("finding")).withColumn(
        "evidence", when(is_license_file, "license_file").otherwise("header")
    )
    inherited = _inherit_directory_license(
        scanned.filter(isnull("finding")).select(_FILE_COLUMNS),
        scanned.filter(is_license_file),
    )
    inherited = inherited.withColumn(
        "evidence", when(isnull("finding"), "none").otherwise("inherited")
    )
    columns = "repo", "path", "finding.*", "evidence"
    return declared.select(*columns).union(inherited.select(*columns))


def find_best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best `license` and `similarity` for each `file` with a matching passage `text`.

    Matches with a lower `rank` take precedence. Passage texts are deduplicated before comparison.
    IDF is computed over the templates only, so a file's result does not depend on other files.
    Out-of-vocabulary terms get the minimum IDF, the same as a term that occurs in every template.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates over {MAX_TEMPLATE_CHARS} characters cannot be broadcast"
        )
    vectors = _vectorize_templates(passages.sparkSession, templates)
    idf_lookup = broadcast(vectors.select("term", "idf").distinct())
    passages = materialize(passages.withColumn("wording", xxhash64("text")))
    # A single shuffle on `wording` is reused by every step through the similarity aggregation.
    terms = _count_terms(passages.dropDuplicates(["wording"]), ["wording"])
    terms = terms.join(idf_lookup, "term", "left").fillna({"idf": 1.0})
    template_weights = vectors.select(
        "term", "template", "license", col("weight").alias("other")
    )
    matches = materialize(
        _normalize_weights(terms, ["wording"])
        .join(broadcast(template_weights), "term")
        .groupBy("wording", "template", "license")
        .agg(F.round(F.sum(col("weight") * col("other")), 6).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("wording")
        .agg(_best_finding(struct("license", "similarity")).alias("best"))
    )
    return (
        lookup_join(passages, matches, ["wording"], spread_by="file")
        .groupBy("file")
        .agg(_best_finding(col("best"), "rank").alias("best"))
        .select("file", "best.*")
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract license file prefixes, doubling up to the full text (rank 0), and notices (rank 1)."""

    def build_prefixes(text: Column) -> Column:
        n_doublings = ceil(log2(greatest(length(text) / MIN_PREFIX_LENGTH, lit(1))))
        exponents = sequence(lit(0), n_doublings)
        return transform(
            exponents, lambda n: left(text, (MIN_PREFIX_LENGTH * 2**n).cast("int"))
        )

    text = col("text")
    prefixes = when(
        _is_license_file(), let(regexp_replace(text, r"\s+", " "), build_prefixes)
    )
    notices = when(
        text.rlike(_KEYWORD_PATTERN), regexp_extract_all(text, lit(NOTICE_PATTERN), 0)
    )
    ranked = files.select(
        "file", posexplode(array(prefixes, notices)).alias("rank", "texts")
    )
    return ranked.select("file", "rank", explode("texts").alias("text"))


def _vectorize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    table = pa.table(
        {
            "template": pa.array(range(len(templates)), pa.int32()),
            "license": pa.array([name for name, _ in templates], pa.string()),
            "text": pa.array([text for _, text in templates], pa.string()),
        }
    )
    terms = _count_terms(spark.createDataFrame(table), ["template", "license"])
    idf = 1 + log(len(templates) / count("*").over(Window.partitionBy("term")))
    return materialize(_normalize_weights(terms.withColumn("idf", idf), ["template"]))


def _count_terms(texts: DataFrame, key_cols: list[str]) -> DataFrame:
    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]++"), 0)
    terms = texts.select(*key_cols, explode(let(words, append_bigrams)).alias("term"))
    return terms.groupBy(*key_cols, "term").count()


def _normalize_weights(terms: DataFrame, key_cols: list[str]) -> DataFrame:
    weight = (1 + log("count")) * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))
    return terms.withColumn("weight", weight / norm)


def _best_finding(finding: Column, *rank_cols: str) -> Column:
    similarity = finding["similarity"]
    is_rights_reserved = finding["license"] == ALL_RIGHTS_RESERVED
    sort_key = struct(
        isnull(similarity), is_rights_reserved, *rank_cols, -similarity, finding
    )
    return min_by(finding, sort_key)


def _inherit_directory_license(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """Add the `finding` from each file's nearest enclosing directory that has a license file.

    Ancestors are looked up once per directory, not once per file.
    """
    parts = _path_parts()
    directory = F.slice(parts, 1, greatest(size(parts) - 1, lit(0))).alias("directory")
    directory_licenses = materialize(
        license_files.groupBy("repo", directory.alias("ancestor")).agg(
            _best_finding(col("finding")).alias("finding")
        )
    )
    files = files.withColumn("directory", directory)
    ancestors = (
        files.select("repo", "directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    nearest_licenses = materialize(
        lookup_join(
            ancestors, directory_licenses, ["repo", "ancestor"], spread_by="directory"
        )
        .groupBy("repo", "directory")
        .agg(max_by("finding", "depth").alias("finding"))
    )
    return lookup_join(
        files, nearest_licenses, ["repo", "directory"], "left", spread_by="file"
    )


def _path_parts() -> Column:
    return array_remove(array_remove(split("path", "/"), ""), ".")


def _is_license_file() -> Column:
    return coalesce(
        substring_index("path", "/", -1).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
