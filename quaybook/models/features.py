"""Tokenization and classification helpers shared by the models."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, alias_columns
from quaybook.functions.text import ascii_upper
from quaybook.sources.scratch import materialize

# Train/test split date: models are trained on earlier data and evaluated on the rest.
TRAINING_CUTOFF = "2024-07-01"


def tokenize_words(text: ColumnOrName) -> Column:
    """Split the full text into distinct tokens of Unicode letters. Null input yields an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(
            ascii_upper(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
        )
    )


def fit_token_classifier(
    examples: DataFrame, label_col: str, num_features: int, weight: str | None = None
) -> PipelineModel | None:
    """Fit a Naive Bayes model that predicts the code in ``label_col`` from ``tokens``, or return None for empty input.

    Duplicate examples are aggregated into weights first. Tokens are hashed, so the model size depends on the number of
    classes rather than the vocabulary.
    """
    count = F.count("*") if weight is None else F.sum(weight)
    weighted_examples = materialize(
        examples.groupBy("tokens", F.col(label_col).alias("answer")).agg(
            count.alias("count")
        )
    )
    if weighted_examples.isEmpty():
        return None
    label_indexer = StringIndexer(
        inputCol="answer", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(weighted_examples)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    # Most hash buckets are empty, so the default Laplace smoothing would overwhelm the counts of rare classes.
    classifier = NaiveBayes(weightCol="count", smoothing=0.01).fit(
        hashing_tf.transform(label_indexer.transform(weighted_examples))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def classify_tokens(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``. Both are null if ``model`` is None."""
    if model is None:
        return df.withColumns(
            {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    confidence = F.array_max(vector_to_array("probability"))
    return model.transform(df).select(
        *df.columns, "predicted", *alias_columns(confidence=confidence)
    )
