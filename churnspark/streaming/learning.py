"""Online learning for the churn model from a stream of labelled rows, scoring each row before training on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnspark.model import ChurnModel
from churnspark.operators.online import OnlineLearner
from churnspark.operators.scoring import score, score_by_model
from churnspark.sources.keyed_table import KeyedTable
from churnspark.sources.model_store import save_model, load_saved_model
from churnspark.streaming.runner import (
    ChangeSet,
    await_termination,
    start_merge_query,
    read_table_stream,
)
from churnspark.workspace import resolve_output_folder

# Training steps per micro-batch: one for each of the twelve months in order, then one for rows without a month.
_STEPS = 13


def prediction_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores each row's scores from the online model and the initial model.

    ``n_learned`` is the number of other rows the online model had been trained on at scoring time.
    """
    columns = {
        "example_id": "bigint",
        "obs_month": "int",
        "churn": "int",
        "n_learned": "bigint",
        "churn_probability": "double",
        "predicted_churn": "int",
        "starting_probability": "double",
    }
    return KeyedTable(spark, f"{folder}/predictions", columns, ["example_id"])


def start_model_updates(
    examples: DataFrame,
    table: KeyedTable,
    start: ChurnModel,
    model_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores feature rows into a ``prediction_table``, then trains on the labelled ones.

    The learner state is committed together with the scores, so no row is trained on twice after a restart.
    A backlog is processed month by month, so later months are scored by a model trained on the earlier ones. The
    current model is saved to ``model_dir`` after every micro-batch.
    """

    def build_change_set(batch_df: DataFrame) -> ChangeSet:
        df = batch_df.withColumn(
            "step", F.expr("IF(obs_month BETWEEN 1 AND 12, obs_month - 1, 12)")
        )
        *pre_step_states, learner = load_current_learner(table, start).learn_in_steps(
            df, "step", _STEPS
        )
        baseline_df = score(df, start).withColumnRenamed(
            "churn_probability", "starting_probability"
        )
        scored_df = score_by_model(
            baseline_df,
            {step: state.model for step, state in enumerate(pre_step_states)},
            "step",
        )
        n_learned = F.get(F.lit([state.n_learned for state in pre_step_states]), "step")
        return ChangeSet(
            scored_df.withColumn("n_learned", n_learned),
            facts={"evidence": learner.saved()},
        )

    def save_current_model() -> None:
        save_model(
            examples.sparkSession, load_current_learner(table, start).model, model_dir
        )

    save_current_model()
    return start_merge_query(
        examples,
        table,
        build_change_set,
        interval=interval,
        after_merge=save_current_model,
    )


def load_current_learner(table: KeyedTable, start: ChurnModel) -> OnlineLearner:
    """Restore the learner from the latest state committed to a ``prediction_table``."""
    return OnlineLearner.resume(start, table.progress.get("evidence"))


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally train the saved model on the feature matrix and return each row's pre-update score.

    Scores are written to ``predictions`` and the updated model to the ``model`` folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = prediction_table(spark, folder)
    initial_model = load_saved_model(spark, data_dir)
    examples = read_table_stream(spark, data_dir, "feature_matrix", files_per_batch)
    await_termination(
        start_model_updates(examples, table, initial_model, f"{folder}/model")
    )
    return table.read()
