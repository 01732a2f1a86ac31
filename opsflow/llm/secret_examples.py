"""Synthetic labelled findings to bootstrap training until reviewed corpus findings are available.

All values are generated from hashes of a row number. None is a real credential.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Templates have the form before|candidate|after. {hex40} expands to up to 40 random characters from
# the named charset, {word} to a dictionary word, and {credential} and {checksum} to a typical name.
_SECRET_TEMPLATES = (
    '{credential} = "|{hex64}|"',
    '{credential} = "|{HEX64}|"',
    "{credential}=|{hex24}| ",
    "{credential}=|{HEX24}{mark}| ",
    "{credential}=|{hex24}{mark}| ",
    "{credential}: |{mixed40}|\n",
    '"{credential}": "|{mixed24}|",',
    "{credential}='|{mixed12}{mark}{digits4}|' ",
    "{credential}=|{Word}{digits4}{mark}| ",
    "{credential} = |{mixed20}/{mixed12}+{mixed8}|\n",
    "|AKIA{MIXED20}| ",
    "|AKIA{MIXED20}|{mark} ",
    "access_key_id = |AKIA{MIXED20}|\n",
    "|ghp_{mixed40}| ",
    "|xoxb-{digits12}-{digits12}-{mixed24}| ",
    "|sk_live_{mixed32}| ",
    "|sk-{mixed48}| ",
    "|AIza{mixed40}| ",
    "|eyJ{mixed32}.eyJ{mixed60}.{mixed44}| ",
    "Authorization: Bearer |{mixed48}|\n",
    "postgres://{word}:|{mixed16}|@{word}.example/{word} ",
    "\n|-----BEGIN RSA PRIVATE KEY-----\n{mixed64}\n{mixed64}\n-----END RSA PRIVATE KEY-----|\n",
)
_FALSE_POSITIVE_TEMPLATES = (
    "{checksum} |{hex40}| ",
    '{checksum} = "|{hex64}|"',
    "{checksum}=|{HEX32}| ",
    "{checksum}: |{mixed32}|\n",
    "|{hex40}| ",
    "|{hex8}-{hex4}-{hex4}-{hex4}-{hex12}| ",
    "|{digits24}| ",
    "|{word}{word}{word}{word}| ",
    "|{Word}{word}{letters8}{word}|, ",
    "|{WORD}{WORD}{WORD}{WORD}|{mark} ",
    "|{WORD}{LETTERS4}{WORD}{WORD}|{mark} ",
    "|{word}{Word}{Word}{Word}|(",
    "|{WORD}_{WORD}_{WORD}| ",
    "|{word}/{word}/{word}-{digits4}/{word}| ",
    "{word}: |{word}{word}| ",
    "{word}=|{digits12}| ",
    "{word}=|{word}&{word}={digits4}| ",
    '{credential} = "|YOUR_{WORD}_HERE|"',
    "{credential}=|changeme| ",
    "{credential}: |<your-{word}>|\n",
    "{credential}=|${{WORD}_{WORD}}|\n",
    '{credential} = "|xxxxxxxxxxxxxxxx|"',
    "{credential} = |settings.{word}_{word}|\n",
    "{credential} = |get{Word}({word})|\n",
)
_PLACEHOLDER_PATTERN = r"\{([A-Za-z]+\d*)\}"
_PLACEHOLDER_CHOICES = {
    "credential": "token password api_key secret client_secret AUTH_TOKEN PASSWORD passwd",
    "checksum": "commit sha256 md5 checksum digest etag request_id revision",
    "mark": "! !! # ### $ %%% * .",
}
# Neutral paths (the leading space adds the empty path), followed by paths typical of each label.
_COMMON_PATHS = " web forum src/main.py docs/guide.md tests/data.py config/app.yaml"
_SECRET_PATHS = f"{_COMMON_PATHS} .env deploy/settings.ini"
_FALSE_POSITIVE_PATHS = f"{_COMMON_PATHS} poetry.lock examples/demo.py"


def generate_synthetic_findings(
    dictionary_df: DataFrame, rows_per_template: int = 100
) -> DataFrame:
    """Generate typical credentials and false positives, with context words from ``dictionary_df``.

    The output has the schema that ``train_secret_model`` expects.
    """
    templates = "\t".join(
        "{word} {word} " + template + "{word}"
        for template in _SECRET_TEMPLATES + _FALSE_POSITIVE_TEMPLATES
    )
    sampled_words_df = dictionary_df.orderBy(F.xxhash64("word")).limit(2000)
    templates_df = (
        sampled_words_df.agg(F.sort_array(F.collect_list("word")).alias("words"))
        .select(
            "words",
            F.posexplode(F.split(F.lit(templates), "\t")).alias("kind", "template"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.lit(rows_per_template))))
    )

    def render_part(part: Column, position: Column) -> Column:
        seed = F.xxhash64("row", "kind", position)
        return F.when(position % 2 == 0, part).otherwise(_random_value(part, seed))

    parts = F.split(F.regexp_replace("template", _PLACEHOLDER_PATTERN, "\t$1\t"), "\t")
    is_secret = F.col("kind") < len(_SECRET_TEMPLATES)
    paths = F.split(
        F.when(is_secret, _SECRET_PATHS).otherwise(_FALSE_POSITIVE_PATHS), " "
    )
    rendered_df = templates_df.select(
        F.split(F.array_join(F.transform(parts, render_part), ""), r"\|").alias("text"),
        _random_choice(paths, F.xxhash64("row", "kind")).alias("path"),
        is_secret.alias("is_secret"),
    )
    text_cols = {
        name: F.col("text")[i]
        for i, name in enumerate(("before", "candidate", "after"))
    }
    return rendered_df.withColumns(text_cols).drop("text")


def _random_choice(choices: Column, seed: Column) -> Column:
    return F.get(
        choices, F.pmod(seed, F.greatest(F.size(choices), F.lit(1))).cast("int")
    )


def _random_value(placeholder: Column, seed: Column) -> Column:
    """Generate a value for a placeholder, upper-cased or capitalised to match its name."""
    name = F.regexp_extract(placeholder, r"\D+", 0)
    max_length = F.regexp_extract(placeholder, r"\d+", 0)
    digest = F.sha2(seed.cast("string"), 512)
    alphanumeric = F.regexp_replace(F.base64(F.unhex(digest)), r"[^A-Za-z0-9]", "")
    random_strings = {
        "hex": digest,
        "digits": F.translate(digest, "abcdef", ""),
        "mixed": alphanumeric,
        "letters": F.lower(F.regexp_replace(alphanumeric, r"\d", "")),
    }
    length = F.ceil(max_length.try_cast("int") * (0.5 + F.pmod(seed, 51) / 100)).cast(
        "int"
    )
    values = {
        **{kind: F.left(value, length) for kind, value in random_strings.items()},
        **{
            kind: _random_choice(F.split(F.lit(choices), " "), seed)
            for kind, choices in _PLACEHOLDER_CHOICES.items()
        },
        "word": _random_choice(F.col("words"), seed),
    }
    value = F.coalesce(
        *[F.when(F.lower(name) == kind, value) for kind, value in values.items()]
    )
    cased = F.when(name == F.upper(name), F.upper(value))
    return cased.when(name == F.initcap(name), F.initcap(value)).otherwise(value)
