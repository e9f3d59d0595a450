"""An incrementally updated training corpus that handles late-arriving and duplicate loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import LEVELS, ROOT_LEVEL, TEXT_COLUMNS, DeskConfig
from tierwise.functions.labels import has_root_label
from tierwise.functions.quoting import extract_passages
from tierwise.operators.corpus import with_training_text
from tierwise.operators.dedup import reassemble_passages
from tierwise.operators.labels import normalize_labels
from tierwise.operators.ranking import first_per_key
from tierwise.plans.corpus import TICKET_COLUMNS
from tierwise.runtime.sizing import broadcast_if_small
from tierwise.runtime.workspace import ScratchSpace
from tierwise.sinks.loads import KeyedTable

PASSAGE_KEY = ["ticket_id", "digest"]
POSITION_KEY = ["row_id", "position"]


def _get_passage_occurrences(emails: DataFrame) -> DataFrame:
    """Return each passage occurrence in a ticket, flagged with whether it is currently retained."""
    exploded = emails.filter(F.isnotnull("ticket_id")).select(
        "ticket_id",
        "row_id",
        "kept",
        F.posexplode("digests").alias("position", "digest"),
    )
    was_kept = F.array_contains("kept", F.col("position"))
    return exploded.select(*PASSAGE_KEY, *POSITION_KEY, was_kept.alias("was_kept"))


class CorpusStore:
    """A persisted corpus that, after each load, matches `build_corpus` on all rows ingested so far.

    Loads may arrive out of order, so a late email can replace a stored one as a passage's first
    occurrence. Each row therefore stores its raw text, its passage hashes (`digests`) and the
    positions retained after deduplication (`kept`). A load uses the hashes to recompute the first
    occurrences of its own passages. Only rows that gain or lose a first occurrence are split,
    cleaned and written again, regardless of ticket size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        desk: DeskConfig = DeskConfig(),
        ticket_id_type: str = "bigint",
    ):
        string_columns_ddl = "".join(
            f"{name} string, " for name in (*TEXT_COLUMNS, "y1", *LEVELS)
        )
        schema = (
            f"row_id bigint, ticket_id {ticket_id_type}, {string_columns_ddl}"
            "digests array<binary>, kept array<int>, text_combined string"
        )
        self._table = KeyedTable(spark, path, schema)
        self._desk = desk

    def merge(self, raw_tickets: DataFrame, load_id: str) -> None:
        """Upsert raw tickets by row_id. Within a load, only exact duplicates may share a row_id.

        Rows that no longer have a root label are removed from the corpus.
        """
        if self._table.has_load(load_id):
            return
        source = raw_tickets.select(*TICKET_COLUMNS)
        passages = extract_passages(F.col("interaction_content"), self._desk)
        digests = F.transform(passages, lambda passage: F.unhex(F.md5(passage)))
        dedup_columns = {"digests": digests, "kept": F.array().cast("array<int>")}
        with ScratchSpace(raw_tickets.sparkSession) as scratch:
            staged = scratch.table(
                normalize_labels(source.distinct()).withColumns(dedup_columns)
            )
            changes = scratch.table(self._flips(staged, source))
            existing = self._table.lookup(changes.join(staged, "row_id", "left_anti"))
            affected = staged.unionByName(existing.drop("text_combined"))
            updated = self._revise(affected.join(changes, "row_id", "left"))
            tombstones = source.filter(~has_root_label()).select("row_id").distinct()
            self._table.upsert(
                updated.unionByName(tombstones, allowMissingColumns=True), load_id
            )

    def read(self) -> DataFrame:
        """Return the current corpus."""
        labelled = self._table.read().filter(F.isnotnull(ROOT_LEVEL))
        return labelled.select("row_id", "ticket_id", "text_combined", *LEVELS)

    def _flips(self, staged: DataFrame, source: DataFrame) -> DataFrame:
        """Return the passage positions in each email whose first-occurrence status changes."""
        incoming = _get_passage_occurrences(staged)
        replaced = _get_passage_occurrences(self._table.lookup(source))
        affected_keys = broadcast_if_small(
            incoming.union(replaced).select(PASSAGE_KEY).distinct()
        )
        existing = (
            _get_passage_occurrences(self._table.read())
            .join(affected_keys, PASSAGE_KEY, "left_semi")
            .join(source.select("row_id").distinct(), "row_id", "left_anti")
        )
        candidates = incoming.unionByName(existing)
        before_and_after = candidates.filter("was_kept").union(
            first_per_key(candidates, PASSAGE_KEY, POSITION_KEY)
        )
        changed = (
            before_and_after.groupBy(POSITION_KEY).count().filter(F.col("count") == 1)
        )
        return changed.groupBy("row_id").agg(F.collect_list("position").alias("flips"))

    def _revise(self, emails: DataFrame) -> DataFrame:
        """Toggle the `flips` positions in `kept` and rebuild each email's training text."""
        changes = F.coalesce("flips", F.array())
        emails = emails.withColumn(
            "kept",
            F.array_except(
                F.array_union("kept", changes), F.array_intersect("kept", changes)
            ),
        )
        exploded = F.posexplode(
            extract_passages(F.col("interaction_content"), self._desk)
        )
        passages = emails.select(
            "row_id", "kept", exploded.alias("position", "passage")
        )
        retained_passages = passages.filter(F.array_contains("kept", F.col("position")))
        return with_training_text(
            reassemble_passages(emails, retained_passages), self._desk
        )
