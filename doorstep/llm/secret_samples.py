"""Synthetic training samples for the secret scanner, for corpora without labelled data."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    transform,
    upper,
    when,
    xxhash64,
)

from doorstep.functions import constant

# Alphabets commonly used to encode keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
# Words commonly found in code identifiers, config keys and URLs.
CODE_WORDS = """
    abstract access account action adapter address admin analytics api application array async
    attribute auth backup balance batch binary block body box browser buffer build button cache
    callback change check child class click client column command component config connection
    content context controller copy count create current custom data debug default delete
    description dialog directory display document download driver dynamic element empty enable
    engine error event exception execute export factory field file filter find format function get
    global graph group handler hash header helper history http image import index input instance
    interface item java job json key layout length level library limit link list load local manager
    map max member message method model module name network next node null number object offset
    option output package page parse path payment plugin policy process product project property
    provider proxy public query queue read request resource response result schema search security
    server service session set size source start status stream string style system table task test
    text thread time type update url user utils validate value version view widget window worker
    write zone
""".split()
_WORDS_PER_NAME = 4
_NAMES_PER_DOCUMENT = 10


def generate_labelled_samples(
    docs: DataFrame, per_source: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate (``sample``, ``is_random``) rows, at most ``per_source`` from each source.

    Random samples are drawn from common key alphabets. Non-random samples are identifiers built
    from programming terms and from the words of hash-sampled documents, so that the model learns
    the corpus's languages. The output depends on the texts, not on row order or partitioning.
    """
    seeds_df = docs.sparkSession.range(per_source).select(
        xxhash64(lit(seed), "id").alias("draw")
    )
    row_seed = col("draw")

    alphabet = _random_choice(lit(list(KEY_ALPHABETS)), row_seed, "alphabet")
    positions = sequence(lit(1), 20 + _random_int_below(lit(45), row_seed, "length"))
    char_indices = transform(
        positions, lambda pos: 1 + _random_int_below(length(alphabet), row_seed, pos)
    )
    key_chars = transform(char_indices, lambda index: alphabet.substr(index, lit(1)))
    keys_df = seeds_df.select(
        array_join(key_chars, "").alias("sample"), lit(True).alias("is_random")
    )

    words = regexp_extract_all("text", lit(r"\b[A-Za-z][a-z]{1,39}\b"), 0)
    max_docs = max(per_source // _NAMES_PER_DOCUMENT, 1)
    sampled_df = (
        docs.select("text", xxhash64(lit(seed), "text").alias("draw"))
        .filter(row_seed % max(docs.count() // max_docs, 1) == 0)
        .distinct()
        .orderBy(row_seed)
        .limit(max_docs)
    )
    name_indices = sequence(lit(1), lit(_NAMES_PER_DOCUMENT))
    corpus_words_df = sampled_df.select(words.alias("words"), row_seed).select(
        "words",
        explode(transform(name_indices, lambda n: xxhash64(row_seed, n))).alias("draw"),
    )
    code_words_df = seeds_df.select(
        constant(CODE_WORDS, "array<string>").alias("words"), row_seed
    )
    identifier = _generate_identifier(col("words"), row_seed).alias("sample")
    words_df = corpus_words_df.union(code_words_df).filter(size("words") > 0)
    return keys_df.union(words_df.select(identifier, lit(False)))


def _generate_identifier(words: Column, row_seed: Column) -> Column:
    """Join random words in a common naming style, occasionally adding a numeric suffix."""
    positions = sequence(lit(1), lit(_WORDS_PER_NAME))
    phrase = lower(
        array_join(
            transform(positions, lambda i: _random_choice(words, row_seed, i)), " "
        )
    )
    title_case = initcap(phrase)
    styles = [(phrase, sep) for sep in ("", "_", "-", "/")]
    styles += [
        (title_case, ""),
        (title_case, ""),
        (title_case, "_"),
        (upper(phrase), "_"),
    ]
    candidates = array(*[replace(cased, lit(" "), lit(sep)) for cased, sep in styles])
    numeric_suffix = concat(
        _random_choice(lit(["", "_", "-", "/"]), row_seed, "joint"),
        _random_int_below(lit(2100), row_seed, "n"),
    )
    suffix = when(
        _random_int_below(lit(8), row_seed, "numbered") == 0, numeric_suffix
    ).otherwise("")
    return concat(_random_choice(candidates, row_seed, "style"), suffix)


def _random_int_below(bound: Column, row_seed: Column, salt: Column | str) -> Column:
    return pmod(xxhash64(row_seed, lit(salt)), bound).cast("int")


def _random_choice(choices: Column, row_seed: Column, salt: Column | str) -> Column:
    return choices[_random_int_below(size(choices), row_seed, salt)]
