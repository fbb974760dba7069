"""Classifiers that suggest charge groups for ledger lines and export codes for unmapped charge codes."""

from functools import reduce
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import is_true, alias_columns
from quaybook.functions.dates import TimestampLike, timestamp_lit
from quaybook.functions.ledger import PAYABLE, RECEIVABLE, in_ledger
from quaybook.models.features import (
    TRAINING_CUTOFF,
    classify_tokens,
    fit_token_classifier,
    tokenize_words,
)
from quaybook.operators.joins import all_not_null, lookup_join, top_per_key
from quaybook.plans.ledger.documents import keyed_lines, join_document_lines
from quaybook.plans.ledger.export_codes import export_codes
from quaybook.sources import files
from quaybook.sources.scratch import materialize, resolve_output_folder
from quaybook.sources.tables import Source, Tables, open_tables

NUM_SUGGESTIONS = 3


def _save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model under a unique name, then write the next version's marker file. Earlier versions are kept."""
    model_name = f"model-{uuid4().hex}"
    version = len(files.glob_relative_paths(spark, folder, "*.current")) + 1
    model.save(f"{folder}/{model_name}")
    files.create_text(spark, f"{folder}/{version:06d}.current", model_name)


def load_charge_group_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model that :func:`charge_group_classifier` saved in ``folder``."""
    if not (markers := files.glob_relative_paths(spark, str(folder), "*.current")):
        raise FileNotFoundError(f"no model in {folder}")
    model_name = files.read_text(spark, f"{folder}/{markers[-1]}")
    return PipelineModel.load(f"{folder}/{model_name}")


def predict_charge_groups(model: PipelineModel | None, lines: DataFrame) -> DataFrame:
    """Classify each line by ``al_desc``, adding ``predicted_group`` and ``confidence``."""
    scored = classify_tokens(
        model, lines.withColumn("tokens", tokenize_words("al_desc"))
    )
    return scored.withColumnRenamed("predicted", "predicted_group").drop("tokens")


def charge_group_classifier(
    spark: SparkSession,
    source: Source,
    cutoff: TimestampLike = TRAINING_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Train and save a charge group classifier on line descriptions, then score all lines outside the training set."""
    tables = open_tables(spark, source)
    charge_groups = tables.charge_codes.select(
        *alias_columns(al_ac="ac_pk", actual_group="ac_chargegroup")
    )
    lines = lookup_join(
        lookup_join(keyed_lines(tables), tables.documents, "ah_pk"),
        charge_groups,
        "al_ac",
    )
    is_training = all_not_null("actual_group") & (
        F.col("ah_invoicedate") < timestamp_lit(cutoff)
    )
    model = fit_token_classifier(
        lines.filter(is_training).withColumn("tokens", tokenize_words("al_desc")),
        "actual_group",
        2**14,
    )
    if model is not None:
        _save_model(
            spark,
            model,
            resolve_output_folder(spark, model_folder, "charge-group-model"),
        )
    scored = predict_charge_groups(model, lines.filter(~is_true(is_training)))
    return scored.select("al_pk", "actual_group", "predicted_group", "confidence")


def _code_training_examples(tables: Tables) -> DataFrame:
    """Return one example per ledger, charge code and distinct ``tokens`` array, weighted by ``count``.

    Every code also gets a placeholder example, so unused codes can still be classified by name and charge group.
    """
    amount_bucket = F.concat_ws(
        ":", F.lit("amount"), "ah_gc", F.floor(F.log(4.0, F.abs("al_lineamount")))
    )
    line_examples = join_document_lines(
        tables, tables.documents.filter(in_ledger(PAYABLE, RECEIVABLE))
    ).select(
        "al_ac",
        "ah_ledger",
        F.array_append(tokenize_words("al_desc"), amount_bucket).alias("tokens"),
        F.lit(1).alias("lines"),
    )
    ledgers = F.explode(F.array(F.lit(PAYABLE), F.lit(RECEIVABLE)))
    placeholder_examples = tables.charge_codes.select(
        "ac_pk", ledgers, F.array(), F.lit(0)
    )
    # Variants of a code, such as FRT1 and LCL-FRT, share character trigrams.
    trigrams = F.regexp_extract_all(
        F.concat_ws("", F.lit("^"), "ac_code", F.lit("$")), F.lit("(?s)(?=(...))."), 1
    )
    code_tokens = F.array_append(
        F.transform(trigrams, lambda trigram: F.concat(F.lit("code:"), trigram)),
        F.concat_ws(":", F.lit("group"), "ac_chargegroup"),
    )
    examples = (
        line_examples.union(placeholder_examples)
        .groupBy("al_ac", "ah_ledger", "tokens")
        .agg(F.sum("lines").alias("lines"))
    )
    return lookup_join(examples, export_codes(tables), "al_ac", "inner").withColumns(
        {
            "tokens": F.concat("tokens", code_tokens),
            "count": F.greatest("lines", F.lit(1)),
        }
    )


def _suggest_export_codes(examples: DataFrame, export_code_col: str) -> DataFrame:
    model = fit_token_classifier(
        examples.filter(all_not_null(export_code_col)),
        export_code_col,
        2**12,
        weight="count",
    )
    return classify_tokens(model, examples.filter(F.col(export_code_col).isNull()))


def export_code_suggestions(
    spark: SparkSession, source: Source, suggestions: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the top export code suggestions and their vote shares for each ledger's unmapped charge codes.

    A classifier is trained on the description, amount, charge group and charge code trigrams of mapped lines. Line
    predictions for each unmapped code are combined by confidence-weighted voting. If no codes are mapped yet, the
    suggestion is null.
    """
    examples = materialize(_code_training_examples(open_tables(spark, source)))
    predictions = reduce(
        DataFrame.union,
        (
            _suggest_export_codes(examples.filter(in_ledger(ledger)), export_code_col)
            for ledger, export_code_col in (
                (PAYABLE, "ap_code"),
                (RECEIVABLE, "ar_code"),
            )
        ),
    )
    code_columns = alias_columns(
        ledger="ah_ledger",
        ac_pk="al_ac",
        charge_code="ac_code",
        charge_group="ac_chargegroup",
    )
    votes = predictions.groupBy(
        *code_columns, F.col("predicted").alias("suggested_code")
    ).agg(
        *alias_columns(
            votes=F.sum(F.col("count") * F.col("confidence")), lines=F.sum("lines")
        )
    )
    # Each window partition holds at most one row per export code.
    code_window = Window.partitionBy("ledger", "ac_pk")
    vote_shares = votes.withColumns(
        {
            "vote_share": F.round(F.col("votes") / F.sum("votes").over(code_window), 6),
            "line_count": F.sum("lines").over(code_window),
        }
    )
    rank_order = [F.desc("vote_share"), "suggested_code"]
    ranked = top_per_key(
        vote_shares, ["ledger", "ac_pk"], rank_order, suggestions, "position"
    )
    return ranked.drop("votes", "lines")
