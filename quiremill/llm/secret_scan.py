"""Scan text for credentials using SQL functions, with a random forest to filter out false positives.

Broad patterns match *candidates*: long tokens containing a digit, tokens with a known credential prefix,
assigned literals, values following a credential name, passwords in URLs, and private keys.
Most candidates are harmless, such as checksums, ids and placeholders. A random forest trained on labelled findings
classifies them by length, character class transition rate, dictionary word coverage, the document's path and the
surrounding words.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiremill.llm.documents import (
    DOC_KEY,
    join_decisions,
    materialize_shared,
    text_hash,
    with_text,
)
from quiremill.llm.expressions import let, replace_spans, text_or_empty
from quiremill.llm.forest import Forest, fit_forest
from quiremill.session import scratch_path

TRAINING_ROWS = 10_000
THRESHOLD = 0.5
CONTEXT_CHARS = 48

# Prefix patterns for common credential types.
FORMATS = {
    "private_key": "-----BEGIN ",
    "aws_access_key": "A[KS]IA[A-Z0-9]{16}$",
    "github_token": "(?:gh[opsur]|github_pat)_",
    "google_api_key": "AIza",
    "slack_token": "xox[abprs]-",
    "stripe_key": "[rs]k_live_",
    "json_web_token": r"eyJ[\w-]+\.",
}

# Private keys and JWTs span multiple tokens, so they have dedicated patterns.
_PREFIXES = [
    prefix.rstrip("$")
    for kind, prefix in FORMATS.items()
    if kind not in ("private_key", "json_web_token")
]
_SECRET_ASSIGNMENT_PATTERN = r"""(?i:auth|credentials?|key|passphrase|passw(?:or)?d|pwd|secret|token)["']?[ \t]{0,40}[=:][ \t]{0,40}"""
_SECRET_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,16}PRIVATE KEY-----)?",
    r"""(?<=["'])(?<=[=:] ?.)[^\s"']{6,}+(?=["'])""",
    r"""(?<==)(?<=(?i:password|passwd|secret|token|key)=)[^\s"'&;]{6,}+""",
    r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)",
    r"(?<![+/_-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++",
    rf"""(?<=[=:]|[=: \t][ \t])(?=\S{{6}})(?<={_SECRET_ASSIGNMENT_PATTERN})(?![\w+]++://)[^\s"'&;]{{5,}}[^\s"'&;,.]""",
    r"(?<![+/_-])(?=[\w+/-]{16})[A-Za-z+/_-]*+[0-9][\w+/-]*+={0,2}",
    rf"(?:{'|'.join(_PREFIXES)})[\w+/-]*+={{0,2}}",
)
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{'|'.join(_SECRET_PATTERNS)})"

# Words that are common in identifiers and placeholders but rare in random keys.
DICTIONARY = """
    access account add admin api app application auth base build cache change class client code config content
    create data default demo dev dummy end enter error example fake file get handler here host image index insert
    json key level list local login main manager model name new none null number page pass password path placeholder
    production read redacted release replace report request response sample secret server service set status string
    table test text the this time todo token type update user value version word write xxx your
""".split()

# Context keywords: preceding words that indicate a candidate's type, and nearby words that mark it as an example.
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passw",
    "pwd",
    "secret",
    "token",
)
IDENTIFIER_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "(?<![a-z])id(?![a-z])",
    "md5",
    "sha[0-9]",
    "uuid",
)
EXAMPLE_WORDS = ("dummy", r"example(?!\.)", "fake", "placeholder", "sample")

# Path patterns that indicate a file's purpose.
PATH_WORDS = {
    "in_tests": ("example", "fixture", "mock", "sample", "test"),
    "in_settings": (r"\.env", "conf", "credential", "deploy", "settings"),
    "in_lock_file": (r"\.lock", r"\.sum", r"-lock\."),
}


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per pattern match: the document key, `path`, `start` (0-based, in code points), `candidate`,
    and the context `before` and `after` it, which stops at the adjacent candidates.
    """

    def extract_matches(gaps: Column) -> Column:
        def to_match_struct(candidate: Column, i: Column) -> Column:
            return F.struct(
                i.alias("number"),
                (F.length(gaps[i]) + F.length(candidate)).alias("advance"),
                candidate.alias("candidate"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.when(
            F.size(gaps) > 1,
            F.transform(
                F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0),
                to_match_struct,
            ),
        )

    texts = docs.select("doc_id", text_hash(), F.col(path_column).alias("path"), "text")
    matches = texts.select(
        *DOC_KEY,
        "path",
        F.inline(let(F.split("text", CANDIDATE_PATTERN), extract_matches)),
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy(*DOC_KEY, "path").orderBy("number"))
    return matches.select(
        *DOC_KEY,
        "path",
        (end - F.length("candidate")).alias("start"),
        "candidate",
        "before",
        "after",
    )


def _secret_kind(candidate: Column) -> Column:
    known_kinds = [
        F.when(candidate.rlike(f"^{prefix}"), kind) for kind, prefix in FORMATS.items()
    ]
    return F.coalesce(*known_kinds, F.lit("generic"))


def _matches_any(text: Column, patterns: Iterable[str]) -> Column:
    return text.rlike(f"(?i){'|'.join(patterns)}")


def features() -> dict[str, Column]:
    """Return the model's feature expressions, keyed by name, over the output of `find_candidates`."""
    candidate = text_or_empty("candidate")
    before = text_or_empty("before")
    after = text_or_empty("after")
    length = F.greatest(F.length(candidate), F.lit(1))
    preceding_words = F.regexp_extract(before, r"(?:\w+\W+){0,2}\z", 0)
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    return {
        "length": length,
        "transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate(r"[-_/.<>{}]"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(candidate, f"(?i){dictionary_pattern}", ""))
        / length,
        "known_format": _secret_kind(candidate) != "generic",
        **{
            name: _matches_any(text_or_empty("path"), patterns)
            for name, patterns in PATH_WORDS.items()
        },
        "after_credential_word": _matches_any(preceding_words, CREDENTIAL_WORDS),
        "after_identifier_word": _matches_any(preceding_words, IDENTIFIER_WORDS),
        "near_example_word": _matches_any(
            F.concat_ws(" ", before, after), EXAMPLE_WORDS
        ),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "in_url": before.endswith(":") & after.startswith("@"),
    }


def _feature_array() -> Column:
    return F.array(*[value.cast("double") for value in features().values()])


def train(
    labelled: DataFrame,
    model_path: str | None = None,
    max_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> Forest:
    """Fit the random forest on `find_candidates` rows with a boolean `is_secret` label, skipping null labels.

    At most `max_rows` rows are used, sampled by hash. The model is saved to `model_path` for use with `Forest.load`.
    """
    candidates = labelled.select(
        "candidate",
        "before",
        "after",
        "path",
        F.col("is_secret").cast("boolean").alias("label"),
    )
    sample = (
        candidates.dropna(subset="label")
        .orderBy(F.xxhash64(F.lit(seed), *candidates.columns))
        .limit(max_rows)
    )
    examples = materialize_shared(
        sample.select(_feature_array().alias("features"), "label"), "labelled-findings"
    )
    return fit_forest(
        examples,
        model_path or scratch_path(labelled.sparkSession, "secret-forest"),
        seed=seed,
    )


def scan(
    docs: DataFrame,
    forest: Forest,
    threshold: float = THRESHOLD,
    path_column: str = "source",
) -> DataFrame:
    """Return candidates scoring at least `threshold`: document key, `path`, `start`, `length`, `kind` and `score`.

    Secret values are omitted, so the result is safe to share. Text is scanned in full, regardless of length.
    Null or empty text has no findings, a null path is treated as empty, and null ids are preserved. Findings are
    deduplicated across rows with the same id, text and path. Other columns are ignored, and empty input produces
    empty output.
    """
    scored = find_candidates(docs, path_column).select(
        *DOC_KEY,
        "path",
        "start",
        F.length("candidate").cast("long").alias("length"),
        _secret_kind(F.col("candidate")).alias("kind"),
        forest.probability(_feature_array()).alias("score"),
    )
    return materialize_shared(scored, "scored-candidates").filter(
        F.col("score") >= threshold
    )


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Return all rows of `docs`, substituting `replacement` for the `findings` from `scan` and updating `n_chars`."""
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans_by_doc = findings.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    joined, decision_col = join_decisions(
        docs, materialize_shared(spans_by_doc, "secret-spans")
    )
    spans = F.col(decision_col)["spans"]
    # UTF-32 uses a fixed four bytes per code point, so an offset can be located without scanning from the start.
    redacted_bytes = replace_spans(
        F.encode("text", "UTF-32"), spans, replacement.encode("utf-32-be"), unit=4
    )
    redacted_text = F.decode(
        F.concat(F.lit(codecs.BOM_UTF32_BE), redacted_bytes), "UTF-32"
    )
    return with_text(
        joined, F.when(spans.isNull(), F.col("text")).otherwise(redacted_text)
    ).drop(decision_col)
