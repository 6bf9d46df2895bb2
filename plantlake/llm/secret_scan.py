"""Detect and redact credentials in text.

A single high-recall regex matches anything that could be a key, token or password. Most matches are checksums,
identifiers, placeholders or just long words, and a random forest trained on labeled findings filters those out
(Saha et al., "Secrets in source code: reducing false positives using machine learning", 2020). Weights for the
context words around a candidate are learned from the same findings.
Scanning, scoring and redaction are row-level Spark SQL expressions, so they require no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from plantlake.llm.characters import entropy, match_ratio
from plantlake.llm.columns import let, text_or_empty, expand_struct, explode_structs
from plantlake.llm.trees import (
    Ensemble,
    build_feature_array,
    fit_ensemble,
    sample_training_rows,
)
from plantlake.llm.word_weights import WordWeights, fit_word_weights, extract_words
from plantlake.sources.checkpoints import materialize

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_CREDENTIAL_WORD = (
    "secret|token|password|passwd|passphrase|pass|pwd|key|credential|auth|bearer"
)
_PADDING = r"[ \t]{0,60}"
_PEM_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A truncated key with no END line is matched through its last base64 line.
_PRIVATE_KEY = rf"-----BEGIN {_PEM_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_PEM_LABEL}|(?:\s++[\w+/=]{{16,}}+)++)"
_QUOTED_VALUE = rf"""(?<=["'])(?<=[=:(,]>?{_PADDING}["'])[^\s"']{{8,}}+(?=["'])"""
_URL_PASSWORD = r"(?<=://[^\s/:@]{0,64}:)[^\s/@]{6,}+(?=@)"
_BARE_VALUE = r"""(?<=\w=)[^\s"'&,;]{8,}+"""
_LONG_TOKEN = rf"{_KEY_CHARACTER}{{16,}}+(?:\.{_KEY_CHARACTER}{{8,}}+){{0,2}}={{0,2}}"
_LOGIN_PASSWORD = r"""(?<=(?:-u|--user)[ =]["']?[\w.@-]{1,64}:)[^\s"']{6,}+"""
_ELEMENT_VALUE = r"(?<=\w{3}>)[^\s<>]{6,}+(?=</)"
_DELIMITED_ALTERNATIVES = "|".join(
    [_QUOTED_VALUE, _URL_PASSWORD, _LOGIN_PASSWORD, _ELEMENT_VALUE, _BARE_VALUE]
)
_DELIMITED_VALUE = rf"""(?<=["':=>])(?:{_DELIMITED_ALTERNATIVES})"""
# After a space, a short value must follow a credential name or auth scheme and must not look like prose.
_CREDENTIAL_NAME = rf"""(?i:(?:{_CREDENTIAL_WORD})(?:["']?{_PADDING}[=:][=>]?| is)|-(?:{_CREDENTIAL_WORD})|: basic|bearer)"""
_NOT_PROSE_LOOKAHEAD = r"(?:(?=[^\s\d]*+\d)|(?<=[=:] |Basic )(?=\S{10}))"
_SPACED_VALUE = rf"""(?<=[ \t])(?=\S{{8}}){_NOT_PROSE_LOOKAHEAD}(?<={_CREDENTIAL_NAME}{_PADDING})[^\s"',;]{{7,}}[^\s"',;.)]"""
# Regardless of syntax, mixed-case or mixed letter-digit values match if they closely follow a credential name.
_MIXED_CHARS_LOOKAHEAD = (
    r"(?=\w{8})(?=[a-z]*+\w)(?=\w*?(?:[a-z][A-Z]|\d[A-Za-z]|[A-Za-z]\d))"
)
_NAMED_VALUE = rf"""{_MIXED_CHARS_LOOKAHEAD}(?<=(?i:{_CREDENTIAL_WORD})[^\w./\n-]{{1,4}})[^\s"'`<,;]{{7,}}[^\s"'`<,;.)]"""
# The short lookbehinds reject most positions early, skipping the more expensive checks.
CANDIDATE_REGEX = rf"(?<!\w)(?:{_PRIVATE_KEY}|{_DELIMITED_VALUE}|{_SPACED_VALUE}|{_LONG_TOKEN}|{_NAMED_VALUE})"

# Words that are common in identifiers, paths and placeholders but rare in random keys.
DICTIONARY = tuple("""
    access account admin api application assets auth base build cache change check class client code config
    connection content controller create data database default demo document dummy enter environ error event example
    factory fake file function generate get handler here home http image index insert interface item key library
    list local main manager message method model module name object password path placeholder private project
    property provider public redacted release replace request resource response sample secret server service session
    settings source static string system test text the this token type update user value version with your
    """.split())
# Credential prefixes used by well-known issuers.
ISSUER_PREFIXES = tuple(
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ rk_live_ xoxb- xoxp- eyJ -----BEGIN".split()
)

_ALPHANUMERIC = string.ascii_lowercase + string.ascii_uppercase + string.digits
_CHARACTER_CLASSES = "a" * 26 + "A" * 26 + "9" * 10
_CONTEXT_CHARACTERS, _NAME_WORDS = 40, 5
_RAW_CONTEXT_CHARACTERS = 4 * _CONTEXT_CHARACTERS
# The minimum length of a URL password. It bounds the number of candidates that fit in a context window.
_MIN_CANDIDATE_LENGTH = 6


@dataclass(frozen=True)
class SecretModel:
    """A random forest over ``finding_features``, plus weights for the context words before and after a candidate."""

    forest: Ensemble
    sides: Sequence[WordWeights] = (WordWeights(), WordWeights())


def _extract_name_words(before: Column) -> Column:
    """Extract the last words of the name preceding a candidate, ignoring earlier prose and values on the line."""
    words = extract_words(regexp_extract(before, r"[\w.:/-]*(?: is)?\W*$", 0))
    return reverse(F.slice(reverse(words), 1, _NAME_WORDS))


def finding_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    context_weights: Sequence[WordWeights],
) -> Column:
    """Build the feature array from a candidate's value, the text before and after it on its line, and its file path."""
    char_classes = translate(value, _ALPHANUMERIC, _CHARACTER_CLASSES)
    features = {
        "length": length(value),
        "entropy": entropy(value),
        "class_transitions": match_ratio(char_classes, r"(.)(?!\1|$)"),
        "digit_letter_transitions": match_ratio(char_classes, "9(?=[aA])|[aA](?=9)"),
        "case_transitions": match_ratio(char_classes, "a(?=A)"),
        "repeated_characters": match_ratio(value, r"(.)(?=\1)"),
        "digits": match_ratio(value, "[0-9]"),
        "symbols": match_ratio(value, r"[^\p{L}0-9]"),
        "vowels": match_ratio(value, "(?i)[aeiou]"),
        "consonant_runs": match_ratio(value, "(?i)[b-df-hj-np-tv-z]{3,}"),
        "longest_part": array_max(
            transform(split(value, r"[\W_]"), lambda part: length(part))
        ),
        "has_prefix": value.rlike(
            r"^[a-z]{2,10}(?:[_-][a-z0-9]{1,6})?[_-][A-Za-z0-9]{16}"
        ),
        "dictionary_coverage": match_ratio(
            lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "issuer_prefix": value.rlike(f"^({'|'.join(ISSUER_PREFIXES)})"),
        "is_expression": value.rlike(r"^[\w.]++[(\[]"),
        "path_of_examples": path.rlike("(?i)test|example|sample|fixture|readme|docs?/"),
        "path_of_settings": path.rlike(
            r"(?i)\.env|config|settings|credential|secret|deploy"
        ),
        "path_of_checksums": path.rlike(r"(?i)lock|\.sum|manifest"),
        "follows_user": before.rlike(r"""(?://|(?:-u|--user)[ =]["']?)[\w.@-]*:$"""),
        "assigned": before.rlike(r"""(?:[=:>] ?|["'`])$"""),
    }
    return concat(
        build_feature_array(features),
        context_weights[0].features(_extract_name_words(before)),
        context_weights[1].features(extract_words(after)),
    )


def fit_secret_model(
    findings_df: DataFrame,
    max_rows: int = 100_000,
    max_words: int = 2000,
    num_trees: int = 21,
    depth: int = 12,
) -> SecretModel:
    """Fit a model on up to ``max_rows`` distinct findings: ``value``, ``before``, ``after``, ``path``, ``is_secret``.

    Reviewed output of ``find_candidates`` has these columns. Unlabeled findings are ignored. For each side of the
    value, weights are learned for the ``max_words`` most frequent words in the sample.
    """
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=depth,
        minInstancesPerNode=6,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    value, before, after, path = columns = [
        col(name) for name in ("value", "before", "after", "path")
    ]
    sample_df = materialize(
        sample_training_rows(
            findings_df.select(*columns, "is_secret"), "is_secret", max_rows
        )
    )
    context_weights = [
        fit_word_weights(sample_df, words, "is_secret", max_words)
        for words in (_extract_name_words(before), extract_words(after))
    ]
    features = finding_features(value, before, after, path, context_weights)
    return SecretModel(
        fit_ensemble(classifier, sample_df, features, "is_secret", max_rows),
        context_weights,
    )


def _split_at_candidates(text: Column) -> Column:
    """Split a text into candidate ``values`` and the ``gaps`` before, between and after them."""

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, CANDIDATE_REGEX)).otherwise(
            array(text)
        )
        return struct(values.alias("values"), gaps.alias("gaps"))

    return let(regexp_extract_all(text, lit(CANDIDATE_REGEX), 0), with_gaps)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling; appending one element at a time would take quadratic time."""

    def add_shifted(totals: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return let(
        numbers,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, add_shifted
        ),
    )


def _contexts_before(values: Column, gaps: Column) -> Column:
    """Return the text preceding each candidate on its line, collapsing whitespace so alignment can't hide a name.

    Earlier candidates are included, since a long name is itself a candidate. The context is joined from the nearest
    values and gaps; taking a substring of the full text would scan from its start for every candidate.
    """
    width = lit(_RAW_CONTEXT_CHARACTERS)
    max_segments = _RAW_CONTEXT_CHARACTERS // _MIN_CANDIDATE_LENGTH + 1

    def build_context(segments: Column, i: Column) -> Column:
        count = least(i + 1, lit(max_segments))
        line = substring_index(
            right(array_join(F.slice(segments, i + 2 - count, count), ""), width),
            "\n",
            -1,
        )
        return right(regexp_replace(line, r"[ \t]++", " "), lit(_CONTEXT_CHARACTERS))

    leading = transform(
        values, lambda _, i: right(concat_ws("", get(values, i - 1), gaps[i]), width)
    )
    return let(
        leading,
        lambda segments: transform(segments, lambda _, i: build_context(segments, i)),
    )


def _contexts_after(values: Column, gaps: Column) -> Column:
    """Return the text following each candidate on its line, including later candidates."""
    width = lit(_CONTEXT_CHARACTERS)
    max_segments = _CONTEXT_CHARACTERS // _MIN_CANDIDATE_LENGTH + 1

    def build_context(segments: Column, i: Column) -> Column:
        return substring_index(
            left(array_join(F.slice(segments, i + 1, max_segments), ""), width), "\n", 1
        )

    trailing = transform(
        values, lambda _, i: left(concat_ws("", gaps[i + 1], get(values, i + 1)), width)
    )
    return let(
        trailing,
        lambda segments: transform(segments, lambda _, i: build_context(segments, i)),
    )


def _build_candidates(cut: Column) -> Column:
    values, gaps = cut["values"], cut["gaps"]
    segment_lengths = transform(
        values, lambda value, i: (length(gaps[i]) + length(value)).cast("long")
    )
    context_arrays = struct(
        _prefix_sums(segment_lengths).alias("end"),
        _contexts_before(values, gaps).alias("before"),
        _contexts_after(values, gaps).alias("after"),
    )

    def build_candidate(value: Column, i: Column, contexts: Column) -> Column:
        return struct(
            (contexts["end"][i] - length(value)).alias("start"),
            contexts["end"][i].alias("end"),
            value.alias("value"),
            contexts["before"][i].alias("before"),
            contexts["after"][i].alias("after"),
        )

    return let(
        context_arrays,
        lambda contexts: transform(
            values, lambda value, i: build_candidate(value, i, contexts)
        ),
    )


def find_candidates(rows: DataFrame, text: str = "text") -> DataFrame:
    """Return one row per candidate for review, with its ``start``, ``end``, ``value``, ``before`` and ``after``."""
    return explode_structs(
        rows, let(_split_at_candidates(text_or_empty(text)), _build_candidates)
    )


def scan_secrets(
    rows: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    marker: str = "[SECRET]",
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Add ``n_candidates``, the candidates classified as ``secrets``, and the ``redacted`` text.

    A candidate is a secret if the fraction of trees voting for it exceeds ``threshold``. Each secret is listed with
    that ``score`` and its half-open code point range, ``start`` and ``end``, but without its value. ``path`` names
    the column holding each text's source path; a null path provides no signal. Texts are scanned in full. Null and
    empty texts have no candidates and are left unchanged.
    """
    source_path = col(path).cast("string") if path else lit("")

    def score_candidate(candidate: Column) -> Column:
        features = finding_features(
            candidate["value"],
            candidate["before"],
            candidate["after"],
            source_path,
            model.sides,
        )
        score = model.forest.score(features)
        return struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            score.alias("score"),
        )

    def build_result(cut: Column, findings: Column) -> Column:
        def redact_if_secret(value: Column, finding: Column) -> Column:
            return when(finding["score"] > threshold, marker).otherwise(value)

        segments = zip_with(
            cut["gaps"],
            zip_with(cut["values"], findings, redact_if_secret),
            lambda a, b: concat_ws("", a, b),
        )
        return struct(
            size(findings).cast("long").alias("n_candidates"),
            F.filter(findings, lambda finding: finding["score"] > threshold).alias(
                "secrets"
            ),
            when(col(text).isNotNull(), array_join(segments, "")).alias("redacted"),
        )

    def score_and_redact(cut: Column) -> Column:
        return let(
            transform(_build_candidates(cut), score_candidate),
            lambda findings: build_result(cut, findings),
        )

    return expand_struct(
        rows, let(_split_at_candidates(text_or_empty(text)), score_and_redact)
    )
