"""Synthetic labeled findings for training the secret scanner until a team has its own reviewed findings.

They are generated from common formats of credentials and false positives. None is a real credential.
Names, casing styles and surrounding syntax are combined at random so the model cannot overfit to a single form.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    initcap,
    lit,
    regexp_replace,
    repeat,
    replace,
    translate,
    upper,
)

from plantlake.llm.draws import (
    SYLLABLES,
    with_round_robin_columns,
    random_column_choice,
    random_concat,
    number,
    random_choice,
)
from plantlake.llm.secret_scan import DICTIONARY, ISSUER_PREFIXES

_HEX = string.hexdigits[:16]
_BASE62 = string.ascii_letters + string.digits
_WORD_PARTS = (
    SYLLABLES
    + "a e in on er en an re es ed ing tion nd nt ly ble sch ch ung qu ou x y f".split()
)

# Base names of settings, grouped by the kind of value they hold.
_NAMES_BY_KIND = {
    "credential": """token secret password passwd pass pwd pw passphrase key api_key access_key secret_key private_key
        auth credential credentials signing_key""",
    "harmless": """sha256 sha1 md5 hash checksum digest commit revision etag integrity fingerprint id uuid guid version
        public_key cache_key""",
    "setting": "name title class host href src value mode region label file url path type user bucket code",
}
# Templates that turn a credential name into a non-secret name.
_NON_SECRET_TEMPLATES = (
    "%_id %_hash %_name dummy_% fake_% mock_% example_% sample_%".split()
)
# Prefixes and suffixes for the base name; they carry no signal about the value.
_NAME_PREFIXES = [""] * 8 + [
    f"{owner}_"
    for owner in "db app client service admin mail store backup cloud web x".split()
]
_NAME_SUFFIXES = [""] * 12 + [
    f"_{variant}"
    for variant in "base production live 2 old base_staging main_eu".split()
]
# Templates for the text preceding a value; "%" is the placeholder for its name.
_ASSIGNMENT_TEMPLATES = [
    *(
        '% = "',
        '%="',
        "% = '",
        "% = ",
        "%=",
        "%=",
        "export %=",
        "%: ",
        "%: '",
        '"%": "',
        "'%' => '",
        '% := "',
    ),
    *("<%>", "--% ", "--%=", "?%=", "the % is ", '%("', "% ", '% "', "('%', '"),
]
_LOGIN_TEMPLATES = [
    "https://%:",
    "%://%:",
    "%://%:",
    "%://admin:",
    "%://:",
    "% -u %:",
    "--user %:",
]
_AUTH_SCHEMES = [
    "Authorization: Bearer ",
    "Authorization: Basic ",
    "Authorization: Token ",
    "Bearer ",
]
_PROSE_PREFIXES = [
    "",
    "",
    "",
    "see ",
    "as shown in ",
    "and then the ",
    "note: ",
    "it was ",
    "(",
]
_TRAILING_CONTEXTS = [
    "",
    '"',
    '",',
    " and so on",
    ".",
    ")",
    " # for example",
    "</item>",
]
_PATHS = [
    "",
    "crawl",
    "forum/thread",
    "src/app.py",
    ".env",
    "config/app.yaml",
    "docs/setup.md",
    "tests/test_app.py",
]


def _random_case(text: Column) -> Column:
    return random_column_choice("case", text, upper(text), initcap(text))


def _fill_template(templates: list[str], content: Column) -> Column:
    return replace(random_choice("frame", templates), lit("%"), content)


def _random_assignment(name: Column) -> Column:
    pascal_case = replace(initcap(translate(name, "_", " ")), lit(" "))
    styled_name = random_column_choice(
        "spelling",
        name,
        name,
        upper(name),
        upper(name),
        pascal_case,
        translate(name, "_", "-"),
    )
    return concat(
        random_choice("lead", _PROSE_PREFIXES),
        _fill_template(_ASSIGNMENT_TEMPLATES, styled_name),
    )


def _build_example_components() -> dict[str, Column]:
    prefix = random_choice("owner", _NAME_PREFIXES)
    suffix = random_choice("variant", _NAME_SUFFIXES)
    base_names = {
        kind: random_choice("name", names.split())
        for kind, names in _NAMES_BY_KIND.items()
    }
    base_names["setting"] = random_column_choice(
        "coined",
        base_names["setting"],
        random_concat(SYLLABLES, 2, 3, purpose="setting"),
    )
    base_names["defused"] = replace(
        random_choice("defusal", _NON_SECRET_TEMPLATES),
        lit("%"),
        base_names["credential"],
    )
    return {
        **{
            kind: concat(prefix, base_name, suffix)
            for kind, base_name in base_names.items()
        },
        "hexadecimal": random_concat(_HEX, 20, 64),
        "base62": random_concat(_BASE62, 16, 64),
        "base64": concat(
            random_concat(_BASE62 + "+/", 12, 88),
            random_choice("padding", ["", "=", "=="]),
        ),
        "letters": random_concat(string.ascii_lowercase, 10, 20),
        "word": random_concat(_WORD_PARTS, 6, 16),
        "short_word": random_concat(SYLLABLES, 2, 5, purpose="short"),
        "phrase": random_concat(DICTIONARY, 1, 5, " "),
        "issuer": random_concat(string.ascii_lowercase, 2, 7, purpose="issuer"),
    }


def generate_synthetic_findings(spark: SparkSession, count: int = 9000) -> DataFrame:
    """Generate ``count`` deterministic labeled findings with the columns that ``fit_secret_model`` expects."""
    components_df = spark.range(count, numPartitions=1).withColumns(
        _build_example_components()
    )
    df = components_df.withColumns(
        {kind: _random_assignment(col(kind)) for kind in (*_NAMES_BY_KIND, "defused")}
    )
    credential = df.credential
    path = random_choice("path", _PATHS)
    prose = random_column_choice(
        "sentence",
        random_choice("lead", _PROSE_PREFIXES),
        concat("short_word", random_choice("gap", [" ", " ", ", ", ". "])),
    )
    benign_context = random_column_choice("context", prose, df.harmless, df.setting)
    login = _fill_template(_LOGIN_TEMPLATES, df.short_word)

    random_token = random_column_choice(
        "alphabet", df.base62, df.base64, _random_case(df.hexadecimal)
    )
    known_issuer_token = concat(
        random_choice("issuer", ISSUER_PREFIXES), _random_case(df.base62)
    )
    unknown_issuer_token = concat(
        "issuer",
        random_choice("kind", ["_", "_", "-", "_live_", "_v1_", "_pat_"]),
        random_concat(_BASE62, 20, 64),
    )
    pem_key = format_string(
        "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
        random_concat(_BASE62, 20, 400),
    )
    word_with_digits = concat(
        initcap("short_word"), random_concat(string.digits + "!", 3, 5)
    )
    password = random_column_choice(
        "style",
        random_concat(_BASE62 + "0123456789!#$%*", 8, 24),
        random_concat(_BASE62, 8, 16),
        word_with_digits,
    )
    phrase = replace(
        _random_case(df.phrase),
        lit(" "),
        random_choice("glue", ["", "_", "-", "/", "."]),
    )
    placeholder = replace(
        random_choice("brackets", ["%", "%", "%2", "<%>", "${%}"]), lit("%"), phrase
    )
    masked_value = repeat(random_choice("mark", "xX0*"), 8 + number("length", 40))
    uuid = regexp_replace(
        random_concat(_HEX, 32, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    variable = random_column_choice(
        "variable", random_concat(DICTIONARY, 1, 3, "."), df.short_word
    )
    expression = concat(
        variable,
        random_choice("call", ["[0]", "[12]", "(32", "256(data", "_v2", "64(x"]),
    )
    date = regexp_replace(
        random_concat(string.digits, 6, 6), "(..)(..)(..)", "20$1-$2-$3"
    )

    example_specs = [
        (True, random_token, credential, path),
        (True, _random_case(df.hexadecimal), credential, path),
        *[(True, password, credential, path)] * 2,
        (
            True,
            df.letters,
            random_column_choice("place", credential, credential, login),
            path,
        ),
        (True, random_column_choice("form", password, random_token), login, path),
        (
            True,
            random_column_choice("form", random_token, df.base64),
            random_choice("scheme", _AUTH_SCHEMES),
            path,
        ),
        (
            True,
            random_column_choice(
                "form", known_issuer_token, known_issuer_token, pem_key
            ),
            benign_context,
            path,
        ),
        (
            True,
            unknown_issuer_token,
            random_column_choice("place", prose, prose, df.setting, credential),
            path,
        ),
        (False, random_token, benign_context, path),
        (
            False,
            random_token,
            benign_context,
            random_column_choice("file", path, "package-lock.json"),
        ),
        (
            False,
            random_token,
            df.defused,
            random_column_choice("file", path, "tests/fixtures.py"),
        ),
        (
            False,
            random_column_choice(
                "form", uuid, random_concat(string.digits, 8, 24), word_with_digits
            ),
            benign_context,
            path,
        ),
        (
            False,
            random_column_choice("form", placeholder, placeholder, masked_value),
            random_column_choice("place", credential, credential, login),
            path,
        ),
        (
            False,
            random_column_choice("form", placeholder, placeholder, masked_value),
            benign_context,
            path,
        ),
        (
            False,
            _random_case(df.word),
            random_column_choice(
                "place", prose, benign_context, "the key is ", "a token "
            ),
            path,
        ),
        (
            False,
            random_column_choice("form", df.word, df.letters),
            benign_context,
            path,
        ),
        (
            False,
            random_column_choice("form", expression, expression, date),
            credential,
            path,
        ),
    ]
    findings_df = with_round_robin_columns(
        df, ("is_secret", "value", "before", "path"), example_specs
    )
    return findings_df.withColumn(
        "after", random_choice("after", _TRAILING_CONTEXTS)
    ).drop("id")
