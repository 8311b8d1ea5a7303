"""Column expressions for the engine's text layouts.

Four layouts exist, all tab-separated key and value:

* index line     ``term<TAB>{doc=tf, doc=tf}``  (entries in any order)
* combined line  ``query<TAB>{doc=score, doc=score}``  (ranking order)
* per-term line  ``term<TAB>{doc=tf, doc=tf}``  (ranking order)
* doc-list line  ``term<TAB> -> doc,  doc,  ``  (each name followed by a comma and two spaces)

Entries are joined by ``", "``.  A document name may itself hold ``=``, so an
entry is split at its *last* ``=``; the count after it is one or more digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_SEPARATOR = ", "
# The count of an entry: the text after its last '=', one or more digits.
COUNT_PATTERN = r"^[0-9]+\z"


def entry_text(name: Column, count: Column) -> Column:
    """``name=count`` for one posting or score."""
    return F.concat(name.cast("string"), F.lit("="), count.cast("string"))


def braces_line(key: Column, entries: Column) -> Column:
    """``key<TAB>{e1, e2, ...}`` from an array of entry strings."""
    return F.concat(key, F.lit("\t{"), F.array_join(entries, ENTRY_SEPARATOR), F.lit("}"))


def doc_list_line(term: Column, docs: Column) -> Column:
    """``term<TAB> -> d1,  d2,  `` from an array of document names."""
    return F.concat(
        term,
        F.lit("\t -> "),
        F.array_join(F.transform(docs, lambda d: F.concat(d.cast("string"), F.lit(",  "))), ""),
    )


def checked_name(doc: Column) -> Column:
    """The document name as text; fails the job on a name no text layout can hold."""
    name = doc.cast("string")
    unsafe = name.contains(ENTRY_SEPARATOR) | name.contains("\n") | name.contains("\r")
    return F.when(
        unsafe,
        F.raise_error(F.concat(F.lit("document name cannot be written as text: "), name)),
    ).otherwise(name)


def index_line_term(line: Column) -> Column:
    """The term of an index line: the text before its first TAB."""
    return F.substring_index(line, "\t", 1)


def index_line_entries(line: Column) -> Column:
    """The entries of an index line as ``array<struct<doc: string, tf: bigint>>``.

    The value after the first TAB loses its first and last character (the
    braces) and is split at ``", "``; each entry splits at its last ``=``
    with plain string functions.  An entry without ``=``, or whose count is
    not one or more digits that fit a long, gets a null ``tf``.
    """
    tab = F.instr(line, "\t")
    value = line.substr(tab + 1, F.length(line))
    body = value.substr(F.lit(2), F.length(value) - 2)

    def entry(e: Column) -> Column:
        count = F.substring_index(e, "=", -1)
        name = e.substr(F.lit(1), F.length(e) - F.length(count) - 1)
        valid = (F.instr(e, "=") > 0) & count.rlike(COUNT_PATTERN)
        return F.struct(name.alias("doc"), F.when(valid, count.try_cast("bigint")).alias("tf"))

    return F.transform(F.split(body, ENTRY_SEPARATOR), entry)


def index_line_well_formed(line: Column, entries: Column) -> Column:
    """True when the line is ``term<TAB>{entry, ...}`` with every entry parsed.

    Malformed: no TAB, value not wrapped in braces (cut off, trailing CR),
    empty braces, or any entry without a name part and a digit count.
    """
    tab = F.instr(line, "\t")
    value = line.substr(tab + 1, F.length(line))
    braced = (tab > 0) & value.startswith("{") & value.endswith("}") & (F.length(value) >= 3)
    every_entry = F.forall(entries, lambda e: e["tf"].isNotNull())
    return F.coalesce(braced & every_entry, F.lit(False))
