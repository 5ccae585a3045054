"""One strict reading of JSON text, shared by all jobs.

A text is valid when it is one complete JSON document: no text after it, no
single quotes, no ``NaN``.  Repeated member names are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A member set behind the text.  It is only found when the text ends where its last document does.
END = "end of the text, 5c0e7d"


def documents(text: Column, schema: str) -> Column:
    """The documents in ``text`` as an array; null when it is malformed.

    The text is read as the inside of an array that another member follows,
    so anything after the first document adds to the array or hides that member.
    (Only a text that closes this array and opens another would pass.)
    """
    whole = F.concat(F.lit('{"documents":['), text, F.lit(f'],"{END}":1}}'))
    read = F.from_json(whole, f"documents array<{schema}>, `{END}` int", STRICT)
    # The transform lets both members be used without parsing the text twice.
    return F.get(F.transform(F.array(read), lambda r: F.when(r[END].isNotNull(), r["documents"])), F.lit(0))


def is_document(text: Column) -> Column:
    """The text is one complete JSON document."""
    return F.coalesce(F.size(documents(text, "string")) == 1, F.lit(False))


def member(entry: Column, name: str) -> Column:
    """A member of an object that was read as a map; of a repeated name, the last value counts."""
    values = F.transform(F.filter(F.map_entries(entry), lambda e: e["key"] == name), lambda e: e["value"])
    return F.try_element_at(values, F.lit(-1))


def is_object(text: Column) -> Column:
    """The text is one complete JSON object."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_document(text)
