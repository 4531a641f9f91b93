"""Detect license notices with a paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on binary unigram and bigram features predicts a paragraph's license family, or
``unknown``. Its probabilities are calibrated on a holdout set. A prediction is accepted only if the paragraph also
contains most of the n-grams of one of that family's templates (:mod:`flightmart.llm.license_catalog`).
"""

import json
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.license_catalog import (
    LICENSE_CLAUSES,
    LICENSE_NAMES,
    NEGATIVE_EXAMPLES,
    OTHER_LICENSE_NAMES,
    NOTICE_TEMPLATES,
    UNKNOWN,
    VERSION_SUFFIXES,
)
from flightmart.llm.tables import (
    hash_fraction,
    deduplicate_by_id,
    checkpoint_to_scratch,
)

FAMILIES = [UNKNOWN, *(LICENSE_NAMES | LICENSE_CLAUSES)]

# Split on a blank line or a line that ends a sentence, so notices wrapped over several lines stay intact.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# Separator between alternative licenses in prose, or between licenses in an SPDX expression.
_ALTERNATIVE_BREAK = r"\s(?:or|and/or|OR|AND)\s"
_MAX_NGRAMS = 20_000
_NUM_CATALOG_EXAMPLES = 5000
_HOLDOUT_FRACTION = 0.2
_TEMPERATURES = [0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


@dataclass(frozen=True)
class LicenseModel:
    """Classifier parameters. ``weights`` maps each ``gram`` (up to 20,000) to its weights in ``FAMILIES`` order."""

    weights: DataFrame
    intercepts: list[float]
    temperature: float = 1.0
    unknown_shift: float = 0.0


def generate_catalog_examples(
    spark: SparkSession, num_examples: int = _NUM_CATALOG_EXAMPLES
) -> DataFrame:
    """Generate ``family`` and ``paragraph`` examples from the catalog, with word dropout and surrounding prose."""

    def random_choice(options: list[str], salt: int) -> Column:
        return F.lit(options)[F.floor(hash_fraction("id", F.lit(salt)) * len(options))]

    def apply_word_dropout(sentence: Column) -> Column:
        words = F.split(sentence, " ")
        retained_words = F.filter(
            words, lambda word, i: (word == "{}") | (hash_fraction("id", word, i) > 0.1)
        )
        return F.when(F.size(words) < 6, sentence).otherwise(
            F.array_join(retained_words, " ")
        )

    names = _flatten_catalog({**LICENSE_NAMES, UNKNOWN: OTHER_LICENSE_NAMES})
    clauses = _flatten_catalog({**LICENSE_CLAUSES, UNKNOWN: NEGATIVE_EXAMPLES})
    family, phrase = (
        random_choice(list(column), 0) for column in zip(*names, *clauses)
    )
    is_name = hash_fraction("id", F.lit(0)) * (len(names) + len(clauses)) < len(names)
    notice = F.replace(
        apply_word_dropout(random_choice(NOTICE_TEMPLATES, 1)),
        F.lit("{}"),
        F.concat(phrase, random_choice(VERSION_SUFFIXES, 2)),
    )
    prefix, suffix = (
        F.when(
            hash_fraction("id", F.lit(salt)) < 0.3,
            random_choice(NEGATIVE_EXAMPLES, -salt),
        )
        for salt in (3, 4)
    )
    paragraph = F.concat_ws(
        ". ",
        prefix,
        F.when(is_name, notice).otherwise(apply_word_dropout(phrase)),
        suffix,
    )
    return spark.range(num_examples, numPartitions=2).select(
        family.alias("family"), paragraph.alias("paragraph")
    )


def train_license_model(examples: DataFrame, max_rows: int = 50_000) -> LicenseModel:
    """Train the classifier on a sample of up to roughly ``max_rows`` rows of ``paragraph`` and ``family``.

    Families outside the catalog are labeled unknown, and rows with a null are dropped. 20% of the paragraphs
    are held out to select the temperature and unknown-class logit shift that minimize log loss.
    """
    spark = examples.sparkSession
    examples = examples.select("paragraph", "family").dropna()
    label = (
        F.greatest(F.array_position(F.lit(FAMILIES), F.col("family")) - 1, F.lit(0))
        .cast("int")
        .alias("label")
    )
    sampled_df = examples.filter(
        hash_fraction("paragraph") * examples.count() < max_rows
    )
    is_holdout = (hash_fraction("paragraph", F.lit(1)) < _HOLDOUT_FRACTION).alias(
        "held_out"
    )
    row_id = F.monotonically_increasing_id().alias("row")
    features_df = checkpoint_to_scratch(
        _with_ngrams(sampled_df.select(row_id, label, is_holdout, "paragraph"))
    )
    train_df = features_df.filter(~F.col("held_out"))
    if train_df.isEmpty():
        raise ValueError("there are no examples to learn from")

    vectorizer = CountVectorizer(
        inputCol="grams",
        outputCol="features",
        binary=True,
        minDF=3,
        vocabSize=_MAX_NGRAMS,
    )
    vectorizer_model = vectorizer.fit(train_df)
    lr = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, tol=1e-4
    )
    lr_model = lr.fit(
        vectorizer_model.transform(train_df).withMetadata("label", _label_metadata())
    )
    weights = list(
        zip(
            vectorizer_model.vocabulary,
            lr_model.coefficientMatrix.toArray().T.round(4).tolist(),
        )
    )
    weights = checkpoint_to_scratch(
        _create_literal_df(spark, weights, gram="string", weights="array<double>")
    )
    return _calibrate_model(
        LicenseModel(weights, lr_model.interceptVector.toArray().tolist()),
        features_df.filter("held_out"),
    )


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    grid_df = _compute_logits(holdout_df, ["row", "label"], model)
    grid_df = grid_df.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
    grid_df = grid_df.withColumn("unknown_shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
    grid_df = _with_probabilities(grid_df, F.col("temperature"), F.col("unknown_shift"))
    log_loss = F.avg(-F.log(F.col("probabilities")[F.col("label")] + 1e-12)).alias(
        "loss"
    )
    losses = grid_df.groupBy("temperature", "unknown_shift").agg(log_loss)
    best_params = (
        losses.orderBy("loss", "temperature", "unknown_shift").drop("loss").first()
    )
    return replace(model, **best_params.asDict()) if best_params else model


def classify_paragraphs(
    paragraphs: DataFrame, key_cols: list[str], model: LicenseModel
) -> DataFrame:
    """Predict each paragraph's ``family`` (possibly unknown) and ``probability``. ``key_cols`` must be a unique key."""
    logits = _compute_logits(
        _with_ngrams(paragraphs.select(*key_cols, "paragraph")), key_cols, model
    )
    scored_df = _with_probabilities(
        logits, F.lit(model.temperature), F.lit(model.unknown_shift)
    )
    max_probability = F.array_max("probabilities")
    family = F.lit(FAMILIES)[F.array_position("probabilities", max_probability) - 1]
    return scored_df.select(
        *key_cols, family.alias("family"), max_probability.alias("probability")
    )


def find_license_notices(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return confirmed notices: ``doc_id``, paragraph ``position``, ``family``, ``probability`` and ``similarity``.

    Similarity is the fraction of a template's n-grams present in the paragraph. Each text is scanned in full, but
    paragraphs that lack the words to reach ``min_similarity`` with any template are filtered out before scoring.
    Alternatives within a paragraph, as in "MIT or Apache", are also scored separately, so a dual license gives two rows.

    Null and empty texts have no notices. Rows with a null id are dropped, and ids are deduplicated by keeping the maximum
    text. Other columns are ignored, and empty input gives an empty result. Ties go to the family listed first.
    """
    key_cols = ["doc_id", "position", "reading"]
    templates = _create_literal_df(
        docs.sparkSession,
        [*_flatten_catalog(LICENSE_NAMES), *_flatten_catalog(LICENSE_CLAUSES)],
        family="string",
        paragraph="string",
    )
    prefilter_words = _select_prefilter_words(
        [row[0] for row in templates.select(_words()).collect()], min_similarity
    )
    paragraphs = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("position", "paragraph"),
    )
    passes_prefilter = F.exists(_words(), lambda word: word.isin(prefilter_words))
    variants = F.posexplode(
        F.array_union(F.array("paragraph"), F.split("paragraph", _ALTERNATIVE_BREAK))
    )
    candidates = paragraphs.filter(passes_prefilter).select(
        "doc_id", "position", variants.alias("reading", "paragraph")
    )
    candidates = checkpoint_to_scratch(
        candidates.filter((F.col("reading") == 0) | passes_prefilter)
    )

    template_ngrams = _with_ngrams(templates).select(
        "family",
        F.col("paragraph").alias("template"),
        F.size("grams").alias("size"),
        F.explode("grams").alias("gram"),
    )
    similarities = (
        _with_ngrams(candidates)
        .select(*key_cols, F.explode("grams").alias("gram"))
        .join(F.broadcast(template_ngrams), "gram")
        .groupBy(*key_cols, "family", "template", "size")
        .agg((F.count("*") / F.col("size")).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy(*key_cols, "family")
        .agg(F.max("similarity").alias("similarity"))
    )
    confirmed_df = classify_paragraphs(candidates, key_cols, model).join(
        similarities, [*key_cols, "family"]
    )
    max_scores = (
        F.max(metric).alias(metric) for metric in ("probability", "similarity")
    )
    return confirmed_df.groupBy("doc_id", "position", "family").agg(*max_scores)


def _flatten_catalog(catalog: dict[str, list[str]]) -> list[tuple[str, str]]:
    return [
        (family, phrase) for family, phrases in catalog.items() for phrase in phrases
    ]


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], **column_types: str
) -> DataFrame:
    """Create a DataFrame from a single JSON literal, which avoids running Python on the executors."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )


def _label_metadata() -> dict:
    """Return label metadata that declares every family as a class, including those with no training examples."""
    return {"ml_attr": {"type": "nominal", "num_vals": len(FAMILIES)}}


def _words() -> Column:
    normalized = F.replace(F.lower("paragraph"), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit("[a-zß-ÿ]+|[0-9]+"), 0)


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add a ``grams`` column with the distinct unigrams and bigrams of each ``paragraph``."""
    words = F.col("grams")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda word, next_word: F.concat_ws(" ", word, next_word),
    )
    return paragraphs.withColumn("grams", _words()).withColumn(
        "grams", F.array_union(words, bigrams)
    )


def _select_prefilter_words(
    templates: list[list[str]], min_similarity: float
) -> list[str]:
    """Select each template's longest and rarest words until ``min_similarity`` is unreachable without one of them."""
    prefilter_words = set()
    common_words = set(" ".join(NEGATIVE_EXAMPLES).lower().split())
    for words in templates:
        remaining = ngrams = {(word,) for word in words} | set(pairwise(words))
        for word in sorted(words, key=lambda word: (-len(word), word in common_words)):
            if len(remaining) / len(ngrams) >= min_similarity:
                prefilter_words.add(word)
                remaining = {ngram for ngram in remaining if word not in ngram}
    return sorted(prefilter_words)


def _compute_logits(
    paragraphs: DataFrame, key_cols: list[str], model: LicenseModel
) -> DataFrame:
    logits = [
        F.zeroifnull(F.sum(F.col("weights")[i])) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    ngrams = paragraphs.select(*key_cols, F.explode_outer("grams").alias("gram"))
    return (
        ngrams.join(F.broadcast(model.weights), "gram", "left")
        .groupBy(*key_cols)
        .agg(F.array(*logits).alias("logits"))
    )


def _with_probabilities(
    df: DataFrame, temperature: Column, unknown_shift: Column
) -> DataFrame:
    calibrated_logits = F.transform(
        "logits",
        lambda logit, i: (logit + (i == 0).cast("int") * unknown_shift) / temperature,
    )
    df = df.withColumn("logits", calibrated_logits)
    df = df.withColumn(
        "odds",
        F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
    )
    denominators = F.array_repeat(
        F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + odds), len(FAMILIES)
    )
    return df.withColumn(
        "probabilities",
        F.zip_with("odds", denominators, lambda odds, total: odds / total),
    )
