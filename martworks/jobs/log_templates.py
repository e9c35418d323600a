"""Message templates persisted across loads of log events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.logs import patterns
from martworks.operators.skew import skew_aware_join
from martworks.storage.scratch import materialize, releases_scratch
from martworks.storage.versioned import VersionedTable


class TemplateStore:
    """Line and message templates from earlier loads, stored under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        schema = "template STRING, first_load BIGINT"
        self._lines = VersionedTable(spark, f"{location}/lines", schema)
        self._messages = VersionedTable(
            spark, f"{location}/messages", f"{schema}, first_seen TIMESTAMP_NTZ"
        )

    def templates(self) -> DataFrame:
        return self._messages.read()

    @releases_scratch
    def assign(self, events: DataFrame, load_id: int) -> DataFrame:
        """Assign a template to each event, setting `is_new` if no earlier load had that template.

        Lines that match a stored template reuse it; new templates are learned only from unmatched
        lines. A message's template consists of its distinct line templates, so stack traces group
        together regardless of depth. Load IDs must increase, and replaying a load is idempotent.
        """
        is_known = F.col("first_load") < load_id
        first_load_col = F.lit(load_id).alias("first_load")
        lines = materialize(patterns.explode_message_lines(events))
        distinct_lines = lines.select("line").distinct()
        matched = materialize(
            patterns.match_line_templates(
                distinct_lines, self._lines.read().filter(is_known)
            )
        )
        unmatched = materialize(distinct_lines.join(matched, "line", "left_anti"))
        learned = materialize(patterns.learn_line_templates(unmatched))
        assigned = materialize(
            patterns.build_message_templates(lines, matched.unionByName(learned))
        )

        message_templates = assigned.groupBy("template").agg(
            F.min("time").alias("first_seen")
        )
        new_message_templates = message_templates.join(
            self.templates().filter(is_known), "template", "left_anti"
        )
        new_line_templates = learned.select("template").distinct()
        for table, df in (
            (self._lines, new_line_templates),
            (self._messages, new_message_templates),
        ):
            table.compact()
            table.append(df.select("*", first_load_col), load_id)
        return skew_aware_join(assigned, self.templates(), "template").select(
            "event_id",
            F.md5("template").alias("template_id"),
            "template",
            "first_seen",
            (~is_known).alias("is_new"),
        )
