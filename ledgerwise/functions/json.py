"""JSON access on landed payload text, through Spark's VARIANT type.

Payloads are parsed once per row into a variant column; fields are read by path from
it. Variant keeps decimal digits exactly (unlike a round trip through double). Jobs
project the parsed document as its own column first (``with_document``): the
optimizer does not copy an expensive expression into every reader of its alias, so
each document is parsed once however many fields are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _marked(text: Column) -> Column:
    """The text as the first element of an array that ends in the text's own hash.

    The parser reads one document and ignores whatever follows it. Here anything that
    follows the document moves or hides the hash, so ``_whole`` can tell."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _whole(marked: Column, text: Column) -> Column:
    """The document of a marked text, NULL unless the document is the whole text."""
    return F.when(
        F.try_variant_get(marked, "$[1]", "long") == F.xxhash64(text), F.try_variant_get(marked, "$[0]", "variant")
    )


def parse(text: Column) -> Column:
    """Variant of JSON text, NULL unless the whole text is one JSON document. Of repeated
    keys in an object the last counts."""
    return _whole(_marked(text), text)


_KIND_OF_SCHEMA = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def kind(value: Column) -> Column:
    """JSON type of a variant: string, number, boolean, array, object or null.

    NULL when the value itself is missing (a path that does not exist).
    """
    head = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in _KIND_OF_SCHEMA.items() for x in pair])
    return F.when(value.isNotNull(), F.coalesce(names[head], F.lit("number")))


def field(value: Column, path: str) -> Column:
    """Sub-value of a variant at a JSON path (as a variant), NULL if missing."""
    return F.try_variant_get(value, path, "variant")


def scalar_text(value: Column) -> Column:
    """Text of a scalar variant: a string as itself, a number or boolean as its JSON
    text; NULL for JSON null, objects, arrays and missing values."""
    # The first character tells the type, which is far cheaper than the variant's schema.
    text = F.to_json(value)
    first = F.substring(text, 1, 1)
    return (
        F.when(first == '"', F.try_variant_get(value, "$", "string"))
        .when(~first.isin("{", "[", "n"), text)
    )


def json_text(value: Column) -> Column:
    """JSON text of any variant value; NULL for JSON null and missing values."""
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def with_document(df, text: str, name: str = "_doc"):
    """``df`` plus the parsed variant of its ``text`` column, for reading many fields.

    Parsing is the expensive step, and the optimizer would otherwise copy it into every
    filter and field that later reads the document (it merges projections by substituting
    their expressions). Guarding both steps, the parse and taking the document out of it, with
    the partition id, which is not deterministic, keeps readers above them: each document is
    parsed and extracted once per row. Filters on the raw columns belong before this step.
    """
    def once(value: Column) -> Column:
        return F.when(F.spark_partition_id() >= 0, value)

    marked = df.withColumn(name, once(_marked(F.col(text))))
    return marked.withColumn(name, once(_whole(F.col(name), F.col(text))))


def is_object_doc(text: Column, doc: Column) -> Column:
    """True when ``doc`` (the parsed ``text``) is a JSON object."""
    return doc.isNotNull() & text.rlike(r"^[ \t\n\r]*\{")


def is_array_doc(text: Column, doc: Column) -> Column:
    """True when ``doc`` (the parsed ``text``) is a JSON array."""
    return doc.isNotNull() & text.rlike(r"^[ \t\n\r]*\[")


def is_object_text(text: Column) -> Column:
    """True when the text is a valid JSON document whose root is an object."""
    return text.rlike(r"^[ \t\n\r]*\{") & parse(text).isNotNull()


def is_array_text(text: Column) -> Column:
    """True when the text is a valid JSON document whose root is an array."""
    return text.rlike(r"^[ \t\n\r]*\[") & parse(text).isNotNull()
