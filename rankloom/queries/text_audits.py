"""Queries on raw text in landing tables: rating lines and dense factor files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_valid_vector
from rankloom.model import Model, stack_sides
from rankloom.operators import blending, diagnostics
from rankloom.operators.factors import vector_health
from rankloom.operators.matrix import RATING_COLUMNS, id_counts, split_by_time
from rankloom.queries.dataset import (
    DENSE_RANK,
    HOLDOUT_START_DATE,
    REG_PARAM,
    SCORED_SQL,
    VALID_RATINGS_SQL,
    resolve_output_dir,
    ratings,
    load_saved_model,
    valid_vector_sql,
)
from rankloom.session import create_local_df
from rankloom.sources import dense_files, rating_files
from rankloom.sources.tables import read_table, write_table


def _strip_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _parse_sql(expr: str, pattern: str, sql_type: str) -> str:
    value = _strip_sql(expr)
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN try_cast({value} AS {sql_type}) END"


def _integer_sql(expr: str) -> str:
    return _parse_sql(expr, "[+-]?[0-9]+", "BIGINT")


def _decimal_sql(expr: str) -> str:
    return _parse_sql(
        expr, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )


CHECKED_LINES_SQL = f"""item_lines AS (
    SELECT file_path, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split({_strip_sql("file_text")}, chr(10)) AS lines FROM item_files)
), parsed AS (
    SELECT 'triples' AS layout, file_name AS source_file, line_no, line_text, 3 AS n_fields,
           {_integer_sql("split_part(line_text, ',', 1)")} AS user_id,
           {_integer_sql("split_part(line_text, ',', 2)")} AS item_id,
           {_integer_sql("split_part(line_text, ',', 3)")} AS rating
    FROM rating_lines
    UNION ALL
    SELECT 'per_item', file_path, line_no, line_text, 2,
           {_integer_sql("split_part(line_text, ',', 1)")},
           {_integer_sql("regexp_extract(file_path, '/...(.*)....$', 1)")},
           {_integer_sql("split_part(line_text, ',', 2)")}
    FROM item_lines WHERE line_no > 1
), checked AS (
    SELECT *, CASE WHEN layout = 'per_item' AND item_id IS NULL THEN 'name'
                   WHEN {_strip_sql("line_text")} = '' THEN 'blank'
                   WHEN len(string_split(line_text, ',')) < n_fields THEN 'short'
                   WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'number'
              END AS reason
    FROM parsed
)"""

DENSE_VECTORS_SQL = f"""item_cells AS (
    SELECT line_no, first_col + generate_subscripts(texts, 1) - 1 AS id, unnest(texts) AS text
    FROM (SELECT *, string_split(piece_text, ',') AS texts FROM h_pieces)
), dense_vectors AS (
    SELECT 'user' AS side, line_no AS id,
           list_transform(string_split(line_text, ','), lambda t: {_decimal_sql("t")}) AS factors
    FROM w_lines
    UNION ALL
    SELECT 'item', id, list({_decimal_sql("text")} ORDER BY line_no) FROM item_cells GROUP BY id
), dense AS (
    SELECT *, {valid_vector_sql("factors", DENSE_RANK)} AS is_sound,
           list_min(factors) = 0 AND list_max(factors) = 0 AS is_gap
    FROM dense_vectors
)"""

DENSE_DOT_SQL = " + ".join(
    f"u.factors[{j}] * i.factors[{j}]" for j in range(1, DENSE_RANK + 1)
)


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lines in either layout that would fail a strict load to the ``quarantine`` table."""
    column_mapping = {"file_name": "source_file", "file_path": "source_file"}
    lines = read_table(spark, data_dir, "rating_lines").withColumnsRenamed(
        column_mapping
    )
    files = read_table(spark, data_dir, "item_files").withColumnsRenamed(column_mapping)
    files_with_id = files.withColumn(
        "item_id", rating_files.item_id_of(F.col("source_file"))
    )
    validated_lines = rating_files.check_triples(lines).unionByName(
        rating_files.check_item_lines(rating_files.spread_item_texts(files_with_id))
    )
    target_dir = resolve_output_dir(spark, output_dir)
    return write_table(
        rating_files.rejected_lines(validated_lines), target_dir, "quarantine"
    )


REJECTED_LINES_SQL = f"""WITH {CHECKED_LINES_SQL}
SELECT layout, source_file, line_no, {_strip_sql("line_text")} AS line_text, reason
FROM checked WHERE reason IS NOT NULL"""


def validate_dense_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids and ratings whose vector in the dense files is valid, zero, invalid or missing."""
    counts = id_counts(ratings(spark, data_dir))
    return vector_health(_load_dense_vectors(spark, data_dir), counts, DENSE_RANK)


DENSE_FILE_HEALTH_SQL = f"""WITH {VALID_RATINGS_SQL}, {DENSE_VECTORS_SQL}
SELECT side,
       CASE WHEN factors IS NULL THEN 'absent' WHEN NOT is_sound THEN 'damaged'
            WHEN is_gap THEN 'zero' ELSE 'sound' END AS status,
       count(*) AS n_ids, count(n) AS n_rated_ids, coalesce(sum(n), 0)::BIGINT AS n_ratings,
       min(id) AS min_id, max(id) AS max_id
FROM dense FULL JOIN counts USING (side, id) GROUP BY side, status"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved and dense-file models on ratings for which both have trained vectors."""
    saved_model = load_saved_model(spark, data_dir)
    dense_model = _load_dense_model(spark, data_dir)
    return diagnostics.compare_models(
        ratings(spark, data_dir), tables=saved_model, dense=dense_model
    )


MODEL_COMPARISON_SQL = f"""WITH {SCORED_SQL}, {DENSE_VECTORS_SQL}, both_known AS (
    SELECT rating, prediction AS a, {DENSE_DOT_SQL} AS b
    FROM known
    JOIN dense u ON u.side = 'user' AND u.id = user_id AND u.is_sound AND NOT u.is_gap
    JOIN dense i ON i.side = 'item' AND i.id = item_id AND i.is_sound AND NOT i.is_gap
    WHERE (list_min(w) != 0 OR list_max(w) != 0) AND (list_min(h) != 0 OR list_max(h) != 0)
)
SELECT count(*) AS n, avg((rating - a) ** 2) AS mse_tables, avg((rating - b) ** 2) AS mse_dense,
       count(*) FILTER (abs(rating - a) < abs(rating - b)) AS n_tables_better,
       count(*) FILTER (abs(rating - b) < abs(rating - a)) AS n_dense_better,
       avg(abs(a - b)) AS mean_gap
FROM both_known"""


def blend_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit blend weights on ratings before October 2024, write them, and predict the holdout set."""
    saved_model = load_saved_model(spark, data_dir)
    dense_model = _load_dense_model(spark, data_dir)
    predictions = blending.add_model_predictions(
        ratings(spark, data_dir), saved=saved_model, dense=dense_model
    )
    train, holdout = split_by_time(predictions, HOLDOUT_START_DATE)
    columns = ["saved_prediction", "dense_prediction"]
    weights = blending.fit_blend(train, columns, REG_PARAM)
    weights_df = create_local_df(
        spark, weights.items(), "term string, weight double"
    ).coalesce(1)
    write_table(weights_df, resolve_output_dir(spark, output_dir), "blend_weights")
    return holdout.select(
        *RATING_COLUMNS,
        *columns,
        blending.blended_prediction(weights).alias("prediction"),
    )


def _load_dense_model(spark: SparkSession, data_dir: str) -> Model:
    valid_vectors = _load_dense_vectors(spark, data_dir).filter(
        is_valid_vector("factors", DENSE_RANK)
    )
    return Model.from_stacked(valid_vectors, DENSE_RANK)


def _load_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_sides(
        dense_files.parse_user_lines(read_table(spark, data_dir, "w_lines")),
        dense_files.parse_item_pieces(
            read_table(spark, data_dir, "h_pieces"), DENSE_RANK
        ),
    )
