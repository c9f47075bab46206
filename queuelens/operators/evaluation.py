"""Evaluate prompts, the classifier, the bot and the note rules against gold labels and against each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.notes import match_note
from queuelens.functions.numbers import percent, ratio, sum_if, wilson_interval
from queuelens.policy import INVALID, NoteRule
from queuelens.scaling.bounds import collect_bounded
from queuelens.scaling.joins import join_lookup


def prompt_predictions(gold: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each gold row once per cached prompt version, with the model's label ``llm`` and an ``uncached`` flag."""
    versions = [
        row[0]
        for row in collect_bounded(
            cache.select("prompt_version").distinct(), "prompt versions"
        )
    ]
    entries = F.collect_set(F.struct("prompt_version", "label"))
    labels_by_ticket = cache.groupBy("ticket_id").agg(
        F.map_from_entries(entries).alias("labels")
    )
    joined = join_lookup(gold, labels_by_ticket, ["ticket_id"])
    exploded = joined.withColumn(
        "prompt_version", F.explode(F.lit(versions).cast("array<string>"))
    )
    label = F.try_element_at("labels", F.col("prompt_version"))
    return exploded.withColumns(
        {"llm": F.coalesce(label, F.lit(INVALID)), "uncached": label.isNull()}
    ).drop("labels")


def prompt_scores(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute accuracy per prompt version and gold set, along with the bot's accuracy on the same rows."""
    n = F.count("*")
    return predictions.groupBy("prompt_version", "gold_set").agg(
        n.alias("n"),
        F.count_if("uncached").alias("uncached"),
        F.count_if(~F.col("llm").isin(*labels)).alias("invalid"),
        _count_correct("llm").alias("llm_hits"),
        (_count_correct("llm") / n).alias("llm_accuracy"),
        _count_correct("bot_tag").alias("bot_hits"),
        (_count_correct("bot_tag") / n).alias("bot_accuracy"),
    )


def filter_misclassified(predictions: DataFrame) -> DataFrame:
    """Return the predictions that differ from the gold label."""
    misclassified = predictions.filter(F.col("llm") != F.col("gold_label"))
    return misclassified.select(
        "prompt_version",
        "gold_set",
        "ticket_id",
        "customer_message",
        "gold_label",
        "llm",
    )


def rank_confusions(misclassified: DataFrame) -> DataFrame:
    """Rank confusion pairs by frequency (``place``) per prompt version and gold set, breaking ties by label."""
    rank_window = Window.partitionBy("prompt_version", "gold_set").orderBy(
        F.desc("mistakes"), "gold_label", "llm"
    )
    confusion_counts = misclassified.groupBy(
        "prompt_version", "gold_set", "gold_label", "llm"
    ).agg(F.count("*").alias("mistakes"))
    rank = F.row_number().over(rank_window).alias("place")
    return confusion_counts.select(
        "prompt_version", "gold_set", rank, "gold_label", "llm", "mistakes"
    )


def top_confusions(misclassified: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent confusion pairs per prompt version and gold set."""
    return rank_confusions(misclassified).filter(F.col("place") <= top_n)


def accuracy_intervals(gold: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute accuracy and its 95% Wilson interval per gold set, for each prompt version and for the bot."""
    all_predictions = predictions.select(
        F.col("prompt_version").alias("labeller"), "gold_set", "gold_label", "llm"
    )
    all_predictions = all_predictions.union(
        gold.select(F.lit("bot"), "gold_set", "gold_label", "bot_tag")
    )
    scores = all_predictions.groupBy("labeller", "gold_set").agg(
        F.count("*").alias("n"), _count_correct("llm").alias("hits")
    )
    low, high = wilson_interval(F.col("hits"), F.col("n"))
    return scores.withColumns(
        {"accuracy": ratio("hits", "n"), "low": low, "high": high}
    )


def precision_recall(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute precision and recall for each label, per prompt version and gold set."""
    is_gold = F.col("gold_label") == F.col("label")
    is_predicted = F.col("llm") == F.col("label")
    return (
        predictions.groupBy("prompt_version", "gold_set", "gold_label", "llm")
        .agg(F.count("*").alias("n"))
        .withColumn("label", F.explode(F.lit(list(labels)).cast("array<string>")))
        .groupBy("prompt_version", "gold_set", "label")
        .agg(
            sum_if(is_gold, "n").alias("gold_rows"),
            sum_if(is_predicted, "n").alias("predicted"),
            sum_if(is_gold & is_predicted, "n").alias("hits"),
        )
        .withColumns(
            {
                "precision": ratio("hits", "predicted"),
                "recall": ratio("hits", "gold_rows"),
            }
        )
    )


def label_transitions(cache: DataFrame) -> DataFrame:
    """Count label transitions from each prompt version to each later one, for tickets cached under both.

    Tickets are pre-aggregated by label history, so version pairs are generated only on that small table.
    """
    history = F.sort_array(F.collect_list(F.struct("prompt_version", "label"))).alias(
        "history"
    )
    old_label_window = Window.partitionBy("old_version", "new_version", "old_label")
    return (
        cache.groupBy("ticket_id")
        .agg(history)
        .filter(F.size("history") > 1)
        .groupBy("history")
        .agg(F.count("*").alias("tickets"))
        .withColumn("old", F.explode("history"))
        .withColumn(
            "new", F.explode(F.filter("history", lambda entry: entry > F.col("old")))
        )
        .groupBy(
            F.col("old.prompt_version").alias("old_version"),
            F.col("new.prompt_version").alias("new_version"),
            F.col("old.label").alias("old_label"),
            F.col("new.label").alias("new_label"),
        )
        .agg(F.sum("tickets").alias("tickets"))
        .withColumn(
            "pct_of_old", percent("tickets", F.sum("tickets").over(old_label_window))
        )
    )


def classifier_scores(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of ``predicted_category`` per gold set, along with the bot's accuracy."""
    n = F.count("*")
    num_correct = _count_correct("predicted_category")
    return predictions.groupBy("gold_set").agg(
        n.alias("n"),
        num_correct.alias("hits"),
        (num_correct / n).alias("accuracy"),
        (_count_correct("bot_tag") / n).alias("bot_accuracy"),
    )


def note_rule_quality(gold: DataFrame, rules: Sequence[NoteRule]) -> DataFrame:
    """Compute the coverage and error rate of the note rules per gold set."""
    return (
        _add_note_label(gold, rules)
        .groupBy("gold_set")
        .agg(
            F.count("*").alias("n"),
            F.count("note_label").alias("suggested"),
            F.count_if(F.isnull("note_label")).alias("blank"),
            F.count_if(F.col("note_label") != F.col("gold_label")).alias("wrong"),
        )
        .withColumns(
            {
                "coverage": ratio("suggested", "n"),
                "error_rate": ratio("wrong", "suggested"),
            }
        )
    )


def note_cross_check(
    labelled_tickets: DataFrame, rules: Sequence[NoteRule]
) -> DataFrame:
    """Compute each model label's agreement rate with the closing notes and its most frequent conflicting note label."""
    note_label = F.col("note_label")
    disagreement = F.when(
        note_label != F.col("label"), F.struct(-F.col("n"), note_label)
    )
    note_label_count = sum_if(note_label.isNotNull(), "n")
    agreement_count = sum_if(note_label == F.col("label"), "n")
    return (
        _add_note_label(labelled_tickets, rules)
        .groupBy("label", "note_label")
        .agg(F.count("*").alias("n"))
        .groupBy("label")
        .agg(
            F.sum("n").alias("tickets"),
            note_label_count.alias("with_note_label"),
            agreement_count.alias("agreeing"),
            percent(agreement_count, note_label_count).alias("agreement_pct"),
            F.min(disagreement)["note_label"].alias("top_other_label"),
        )
    )


def _count_correct(prediction_col: str) -> Column:
    return F.count_if(F.col(prediction_col) == F.col("gold_label"))


def _add_note_label(df: DataFrame, rules: Sequence[NoteRule]) -> DataFrame:
    return df.withColumn("note_label", match_note("agent_notes", rules)["note_label"])
