"""Changes whose before image no captured change produced."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.diffs import row_fields, writer_fields_map


def unexplained_changes(changes: DataFrame, row_schema: T.StructType, schemas: Mapping[int, str]) -> DataFrame:
    """Updates and deletes of one table whose before image equals the after
    image of no other message: an earlier change was lost.

    Images are compared in the columns that both messages' writer schemas
    have. There are few such sets of columns, one per schema version at most,
    so each image is looked up once for every set. After images are first
    reduced to one row per distinct image, whatever the number of messages.
    ``changes`` holds every message once.
    """
    names = [f.name for f in row_schema.fields]
    had = F.try_element_at(writer_fields_map(schemas), F.col("schema_id"))
    columns = F.filter(F.array(*[F.lit(n) for n in names]), lambda n: F.coalesce(F.array_contains(had, n), F.lit(False)))
    known = changes.withColumn("columns", columns)
    sets = sorted({tuple(n for n in names if n in fields) for fields in _field_sets(schemas)})

    def looked_up(image: str, own_first: bool):
        """The image under every pair of column sets that its message can be in."""
        keys = []
        for other in sets:
            shared = F.array_intersect("columns", F.array(*[F.lit(n) for n in other]).cast("array<string>"))
            theirs = F.lit(",".join(other))
            own = F.array_join("columns", ",")
            values = F.struct(*[F.when(F.array_contains(shared, n), F.col(image)[n]).alias(n) for n in names])
            keys.append(F.struct((own if own_first else theirs).alias("before_set"),
                                 (theirs if own_first else own).alias("after_set"), values.alias("image")))
        return F.explode(F.array(*keys))

    position = F.struct("partition", "offset")
    made = (known.where(F.col("after").isNotNull()).select(position.alias("at"), looked_up("after", False).alias("key"))
            .groupBy("key").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    asked = (known.where(F.col("op").isin("u", "d") & F.col("before").isNotNull())
             .select(position.alias("at"), F.col("before")[names[0]].alias(names[0]), "op", "ts",
                     looked_up("before", True).alias("key")))
    explained = F.coalesce((F.col("first") != F.col("at")) | (F.col("last") != F.col("at")), F.lit(False))
    return (asked.join(made, asked["key"].eqNullSafe(made["key"]), "left")
            .groupBy("at", names[0], "op", "ts").agg(F.max(explained).alias("explained"))
            .where(~F.col("explained"))
            .select("at.partition", "at.offset", names[0], "op", "ts"))


def _field_sets(schemas: Mapping[int, str]) -> list[list[str]]:
    return [fields for text in schemas.values() if (fields := row_fields(text)) is not None]
