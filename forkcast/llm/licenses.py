"""License statements in texts: ordered signature rules behind a keyword gate.

A text without any naming word costs one scan.  In the others, the words around
each license name are matched against the patterns of that name only.  A
match that lies within another of at least its priority is suppressed, which
also lets a denial ("not licensed under the GPL") silence the statement in it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import bind

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEFORE, AFTER = 9, 12  # words around a license name that a pattern may reach

# Phrases whose every place is reported, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, word that names the license, and a pattern of the name in lower-case words.
NAMES = [
    ("agpl-3", "affero", r"(gnu )?affero general public( license)?"),
    ("agpl-3", "agpl", r"(gnu )?agpl( ?v?3)?"),
    ("apache-1", "apache", r"apache( software)?( license)?( version)? v?1( [01])?"),
    ("apache-2", "apache", r"(?!apache( software)?( license)?( version)? v?1 )apache( software)?( license)?( version)?( v?2)?( 0)?"),
    ("artistic-1", "artistic", r"artistic( license)?( version)? v?1( 0)?"),
    ("artistic-2", "artistic", r"(?!artistic( license)?( version)? v?1 )artistic( license)?( version)?( v?2)?( 0)?"),
    ("bsd-2", "bsd", r"(simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3", "bsd", r"(new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("bsl-1", "boost", r"boost software( license)?( 1)?( 0)?"),
    ("cc-by", "attribution", r"(creative commons )?attribution(?! (non ?commercial|no ?deriv|share ?alike))( [1-4] [05])?"),
    ("cc-by-nc", "noncommercial", r"(creative commons )?attribution noncommercial(?! (no ?deriv|share ?alike))( [1-4] [05])?"),
    ("cc-by-nc-nd", "noncommercial", r"(creative commons )?attribution noncommercial no ?deriv(ative)?s( [1-4] [05])?"),
    ("cc-by-nc-sa", "noncommercial", r"(creative commons )?attribution noncommercial share ?alike( [1-4] [05])?"),
    ("cc-by-nd", "noderivatives", r"(creative commons )?attribution noderivatives( [1-4] [05])?"),
    ("cc-by-nd", "noderivs", r"(creative commons )?attribution noderivs( [1-4] [05])?"),
    ("cc-by-sa", "sharealike", r"(creative commons )?attribution sharealike( [1-4] [05])?"),
    ("cc-by", "cc", r"cc by(?! (nc|nd|sa) )( [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?! (nd|sa) )( [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd( [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa( [1-4] [05])?"),
    ("cc0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("creative-commons", "creative", r"creative commons"),
    ("cddl-1", "cddl", r"cddl( 1)?( 0)?"),
    ("ecl-2", "educational", r"educational community( license)?"),
    ("epl", "eclipse", r"eclipse public( license)?( v?[12] 0)?"),
    ("eupl", "eupl", r"eupl( v?1 [12])?"),
    ("gfdl", "documentation", r"(gnu )?free documentation( license)?"),
    ("gpl", "gnu", r"gnu general public( license)?"),
    ("gpl", "gpl", r"(gnu )?gpl( ?v?[23])?"),
    ("isc", "isc", r"isc"),
    ("lgpl", "lesser", r"(gnu )?lesser general public( license)?"),
    ("lgpl", "lgpl", r"(gnu )?lgpl( ?v?[23])?( 1)?"),
    ("mit", "mit", r"mit"),
    ("mpl-1", "mozilla", r"mozilla public( license)?( version)? v?1( [01])?"),
    ("mpl-2", "mozilla", r"(?!mozilla public( license)?( version)? v?1 )mozilla public( license)?( version)?( v?2)?( 0)?"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-rl", "microsoft", r"microsoft reciprocal"),
    ("odbl", "database", r"open (data commons open )?database( license)?"),
    ("ofl-1", "font", r"(sil )?open font( license)?( 1 1)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2", "python", r"python software foundation( license)?( version)?( 2)?"),
    ("public-domain", "domain", r"public domain"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib( libpng)?"),
]
# Label, a rare word, and the words around it in which a license's own text begins or names its terms.
TEXTS = [
    ("apache-2", "reproduction", r"terms and conditions for use reproduction and distribution"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd-3", "endorse", r"(may|be) (not )?be used to endorse or promote products derived from this software"),
    ("bsl-1", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining"),
    ("cc0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably"),
    ("gpl", "verbatim", r"permitted to copy and distribute verbatim copies of this license document"),
    ("isc", "fee", r"for any purpose with or without fee is hereby granted"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
]
# Every rule needs its naming word, and each of PHRASES holds one.
GATE = f"(?<!{WORD[:-1]})(?i:{'|'.join(sorted({word for _, word, _ in NAMES + TEXTS}))})(?!{WORD[:-1]})"
DENIED = ""  # label of a rule that only suppresses others
# Priority (2 is the surest statement, 3 a denial) and the words in which a name counts; {} stands for the name.
FORMS = [
    (3, r"(not|never|no longer|cannot be)( \S+)? (licen[sc]ed|released|distributed|available|published|shared)( to you)?"
        r" under( the| an?)?( terms of the)? {}( licen[sc]e)?"),
    (3, r"(not|never|no longer)( \S+)? (dedicated to|placed in|in|into) the {}"),
    (3, r"(not|never|no longer) under( the| an?)?( terms of the)? {}( licen[sc]e)?"),
    (2, r"licen[sc]ed( to you)? under( the| an?)?( terms of the)? {}( licen[sc]e)?"),
    (2, r"(released|distributed|available|published|shared) under( the| an?)?( terms of the)? {}( licen[sc]e)?"),
    (2, r"spdx licen[sc]e identifier {}"),
    (2, r"(dedicated to|placed in|in|into) the {}"),
    (1, r"under( the| an?)?( terms of the)? {}( licen[sc]e)?"),
    (1, r"licen[sc]e {}"),
    (1, r"{} licen[sc]ed?"),
    (0, r"see( the)? {}( licen[sc]e)?( for details)?"),
]


def _rules() -> Column:
    """A map from the naming word to its ordered rules: each name in each form, and the licenses' own texts."""
    by_word: dict[str, list[Column]] = {}

    def add(word: str, priority: int, label: str, pattern: str) -> None:
        by_word.setdefault(word, []).append(F.struct(
            F.lit(priority).alias("priority"), F.lit(label).alias("label"), F.lit(f"(?<= ){pattern}(?= )").alias("pattern")))
    for priority, form in FORMS:
        for label, word, name in NAMES:
            if ("in|into) the {}" in form) == (label == "public-domain"):
                add(word, priority, DENIED if priority == 3 else label, form.replace("{}", f"({name})"))
    for label, word, pattern in TEXTS:
        add(word, 2, label, pattern)
    return F.create_map(*(x for word, rules in by_word.items() for x in (F.lit(word), F.array(*rules))))


def _count(text: Column) -> Column:
    """Spaces in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, phrase: str) -> Column:
    """Each place, from 0, where the words of a phrase stand one after another."""
    first, *rest = phrase.split(" ")
    near = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
    def follows(i: Column) -> Column:
        good = F.lit(True)
        for k, word in enumerate(rest, 1):
            good = good & (F.get(words, i + k) == word)
        return F.coalesce(good, F.lit(False))
    return F.filter(near, follows)


def _matches(words: Column, rules: Column) -> Column:
    """Every rule's match around the word that names its license: start, end, priority and label."""
    def around(word: Column, i: Column) -> Column:
        start = F.greatest(i - BEFORE, F.lit(0))
        return bind(F.concat(F.lit(" "), F.array_join(F.slice(words, start + 1, BEFORE + AFTER), " "), F.lit(" ")),
                    lambda near: F.transform(
                        F.filter(F.element_at(rules, word), lambda r: F.regexp_like(near, r["pattern"])),
                        lambda r: bind(F.regexp_instr(near, r["pattern"]), lambda at: bind(
                            start + _count(F.substring(near, F.lit(1), at - 1)) - 1, lambda first: F.struct(
                                first.alias("start"),
                                (-first - _count(F.regexp_substr(near, r["pattern"])) - 1).alias("minus_end"),
                                (-r["priority"]).alias("minus_priority"), r["label"].alias("label"))))))
    named = F.transform(words, lambda w, i: F.when(F.element_at(rules, w).isNotNull(), around(w, i)))
    return F.array_sort(F.array_distinct(F.flatten(F.filter(named, lambda m: m.isNotNull()))))


def _unsuppressed(matches: Column) -> Column:
    """Labels and highest priority of the matches that lie in no other of at least their priority.

    Matches come by start, the longest first, so one pass with the farthest end of each priority decides.
    """
    empty = F.struct(*(F.lit(-1).alias(f"end{p}") for p in range(4)), F.lit(-1).alias("surest"),
                     F.array().cast("array<string>").alias("labels"))

    def add(state: Column, m: Column) -> Column:
        priority, end = -m["minus_priority"], -m["minus_end"]
        reach = F.greatest(*(F.when(F.lit(p) >= priority, state[f"end{p}"]).otherwise(-1) for p in range(4)))
        ends = (F.when((priority == p) & (end > state[f"end{p}"]), end).otherwise(state[f"end{p}"]).alias(f"end{p}")
                for p in range(4))
        return F.when(reach >= end, state).otherwise(F.struct(
            *ends, F.when(m["label"] == DENIED, state["surest"]).otherwise(F.greatest(state["surest"], priority)).alias("surest"),
            F.when(m["label"] == DENIED, state["labels"]).otherwise(
                F.array_union(state["labels"], F.array(m["label"]))).alias("labels")))
    return F.aggregate(matches, empty, add)


def license_labels(docs: DataFrame) -> DataFrame:
    """License statements of every row of ``docs`` (doc_id, text).

    Columns: doc_id, n_words, n_base (places of PHRASES), first_word and
    last_word (their first and last place in words from 0, else NULL),
    base_labels, labels (those of the rules too; both distinct, sorted and
    joined by commas) and score (0 without a label, up to 1 for an explicit
    statement).  A statement that a text denies has no label, except that the
    places of PHRASES always count.  NULL and empty texts have no words and no labels.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.transform(F.regexp_extract_all(text, F.lit(WORD), 0),
                        lambda w: F.translate(w, ascii_uppercase, ascii_lowercase))

    def labelled(words: Column, phrase: str) -> Column:
        return F.transform(_places(words, phrase), lambda i: F.struct(
            i.alias("place"), F.lit(PHRASES[phrase]).alias("label")))

    def scan(words: Column) -> Column:
        return F.struct(
            F.concat(*(labelled(words, phrase) for phrase in PHRASES)).alias("base"), _unsuppressed(_matches(words, _rules())).alias("rules"))
    scanned = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                          F.when(text.rlike(GATE), bind(lower, scan)).alias("found"))
    base = F.coalesce("found.base.label", F.array().cast("array<string>"))
    labels = F.array_sort(F.array_distinct(F.concat(base, F.coalesce("found.rules.labels", F.array().cast("array<string>")))))
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min("found.base.place").cast("long").alias("first_word"),
        F.array_max("found.base.place").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(
            F.greatest(F.coalesce("found.rules.surest", F.lit(-1)) * 0.2 + 0.6, F.lit(0.0)) *
            F.when(F.size(labels) > 0, 1.0).otherwise(0.0)).alias("score"))
