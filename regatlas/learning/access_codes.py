"""Predict a field's access code from the other columns of its row.

Uses naive Bayes over hashed tokens, which trains in one pass and has a fixed model size.
The confidence is useful for ranking suggestions, but is uncalibrated and overstates their accuracy.
"""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from regatlas.functions import access, numbers
from regatlas.functions.columns import with_sql_columns, string_array_literal
from regatlas.operators.joins import lookup_join
from regatlas.operators.normalize import drop_reserved
from regatlas.operators.sheets import ROW_KEY
from regatlas.sources.store import Store
from regatlas.storage.folders import OwnedFolder
from regatlas.storage.tables import Table

N_FEATURES = 2**14
SMOOTHING = 0.05

_FEATURE_COLUMNS = ("field", "width", "reset_value", "description")


def suggest_access_codes(store: Store, output: str, cutoff: datetime) -> DataFrame:
    """Train on the workbooks modified before `cutoff`, and predict a code for each field of the later ones.

    Writes the model, the returned `suggestions` table and an `accuracy` table to `output`. The
    `accuracy` table compares the model with a majority-class baseline.
    """
    spark = store.workbooks.sparkSession
    is_training = store.workbooks.modified_at < cutoff
    train(
        labelled_rows(store.register_rows, store.workbooks.where(is_training)), output
    )
    predictions = predict(
        labelled_rows(store.register_rows, store.workbooks.where(~is_training)), output
    )
    predictions = predictions.select(
        *ROW_KEY, "field", "given_code", "predicted_code", "confidence"
    )
    suggestions = Table(spark, f"{output}/suggestions").replace(predictions)

    codes, _ = _get_model_metadata(Table(spark, f"{output}/codes"))
    baseline_expr = f"'{codes[0]}'" if codes else "CAST(NULL AS STRING)"
    accuracy = suggestions.where("given_code IS NOT NULL").selectExpr(
        "count(*) AS n_rows",
        "avg(int(predicted_code = given_code)) AS accuracy",
        f"{baseline_expr} AS baseline_code",
        f"avg(int(given_code = {baseline_expr})) AS baseline_accuracy",
    )
    Table(spark, f"{output}/accuracy").replace(accuracy)
    return suggestions


def labelled_rows(register_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the workbooks' distinct non-reserved field rows, not forward-filled, with `given_code` if recognized."""
    rows = lookup_join(
        drop_reserved(register_rows), workbooks, "workbook_id", "left_semi"
    )
    label_expr = f"CASE WHEN {access.is_known_code('attribute')} THEN upper(attribute) END AS given_code"
    return rows.selectExpr(*ROW_KEY, *_FEATURE_COLUMNS, label_expr).distinct()


def train(rows: DataFrame, output: str) -> None:
    """Fit and save a model on the labelled rows, and record its labels and path in the `codes` table."""
    spark = rows.sparkSession
    examples = rows.where("given_code IS NOT NULL")
    label_counts = examples.groupBy("given_code").count()
    # Safe to collect: there is only one row per access code.
    sorted_counts = sorted(
        label_counts.collect(), key=lambda row: (-row["count"], row.given_code)
    )
    codes_expr = f"CAST({string_array_literal(row.given_code for row in sorted_counts)} AS ARRAY<STRING>)"
    model_path = None
    if sorted_counts:
        model_path = f"{OwnedFolder(spark, output, 'model').uri()}/naive_bayes"
        examples = with_sql_columns(
            _with_features(examples),
            label=f"array_position({codes_expr}, given_code) - 1",
        )
        NaiveBayes(smoothing=SMOOTHING).fit(examples).save(model_path)
    metadata = spark.sql(
        f"SELECT {codes_expr} AS codes, CAST(:path AS STRING) AS model",
        {"path": model_path},
    )
    Table(spark, f"{output}/codes").replace(metadata)


def predict(rows: DataFrame, output: str) -> DataFrame:
    """Add `predicted_code` and `confidence` using the model in `output`. Both are null if there was no training data."""
    codes, model_path = _get_model_metadata(Table(rows.sparkSession, f"{output}/codes"))
    if not codes:
        return with_sql_columns(
            rows,
            predicted_code="CAST(NULL AS STRING)",
            confidence="CAST(NULL AS DOUBLE)",
        )
    scored = NaiveBayesModel.load(model_path).transform(_with_features(rows))
    scored = scored.select(*rows.columns, vector_to_array("probability").alias("odds"))
    prediction_expr = f"element_at({string_array_literal(codes)}, CAST(array_position(odds, array_max(odds)) AS INT))"
    return with_sql_columns(
        scored, predicted_code=prediction_expr, confidence="array_max(odds)"
    ).drop("odds")


def _get_model_metadata(metadata_table: Table) -> tuple[list[str], str | None]:
    """Return the saved model's access codes, most frequent first, and its path."""
    return tuple(metadata_table.read().first())


def _with_features(rows: DataFrame) -> DataFrame:
    name_expr = "trim(BOTH '_' FROM regexp_replace(lower(field), '[^a-z]+', '_'))"
    tokens_expr = f"""concat_ws(' ',
        concat('name:', replace({name_expr}, '_', ' name:')),
        concat('ending:', substring_index({name_expr}, '_', -1)),
        concat('width:', {numbers.int32("width")}),
        concat('cleared:', {numbers.reset_bits("reset_value")} = 0),
        regexp_replace(lower(description), r'\\P{{L}}+', ' ')
    )"""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(
        with_sql_columns(rows, words=f"split({tokens_expr}, ' ')")
    )
