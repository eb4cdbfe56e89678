"""License statements found by ordered signature rules.

Texts are read as words: runs of ASCII letters and digits or other non-ASCII characters, with A-Z
lower-cased. Every rule has a middle word: one that begins like "license", the "under" of a short notice such as
"released under GPLv3", or a word of a license's own text. Around each such word a window is cut, and only
those rules run on it whose keyword is in the window, be it with a version number at its end. A detection is
dropped if one of the same or a higher priority covers all its words; plain mentions of the three basic
phrases always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
ANCHOR = "^(?:licen[cs]|lizen[sz])"
REACH = 12
BLOCK_WORDS = 500
GRANTED = "(?:released|distributed|available|provided|published|offered|shared)"

#: Label, keyword and name (a regex over single-spaced words) of each license family.
FAMILIES = [
    ("agpl", "affero", "(?:gnu )?affero general public"), ("agpl", "agpl", "(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("afl", "academic", "academic free"), ("apache", "apache", "apache(?: software)?"), ("apsl", "apple", "apple public source"),
    ("artistic", "artistic", "(?:perl )?artistic"), ("beerware", "beerware", "beerware"), ("blueoak", "oak", "blue oak model"),
    ("bsd", "bsd", "(?:new |modified |simplified |[0234] clause )?bsd(?: [0234] clause)?"), ("bsl", "boost", "boost software"),
    ("busl", "business", "business source"), ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"), ("cc-by", "cc", "cc by"),
    ("cc-by", "creative", "creative commons attribution"), ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial"), ("cc-by-nc-nd", "nd", "cc by nc nd"),
    ("cc-by-nc-sa", "sa", "cc by nc sa"), ("cc-by-nd", "nd", "cc by nd"), ("cc-by-sa", "sa", "cc by sa"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike"), ("cddl", "distribution", "common development and distribution"),
    ("cecill", "cecill", "cecill(?: [bc])?"), ("cpl", "common", "common public"), ("ecl", "educational", "educational community"),
    ("epl", "eclipse", "eclipse public"), ("eupl", "european", "european union public"), ("fdl", "documentation", "gnu free documentation"),
    ("gpl", "general", "(?:gnu )?general public"), ("gpl", "gpl", "(?:gnu )?gpl(?: ?v?[123](?: 0)?)?"), ("hpnd", "historical", "historical permission notice"),
    ("ipl", "ibm", "ibm public"), ("isc", "isc", "isc"), ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"), ("lgpl", "library", "(?:gnu )?library general public"),
    ("lppl", "latex", "latex project public"), ("mit", "mit", "mit"), ("mit", "expat", "expat"), ("mpl", "mozilla", "mozilla public"),
    ("ms-pl", "microsoft", "microsoft public"), ("ms-rl", "reciprocal", "microsoft reciprocal"), ("ncsa", "ncsa", "university of illinois ncsa open source"),
    ("odbl", "database", "open database"), ("ofl", "font", "(?:sil )?open font"), ("openssl", "openssl", "openssl"), ("osl", "open", "open software"),
    ("php", "php", "php"), ("postgresql", "postgresql", "postgresql"), ("python", "python", "python software foundation"),
    ("qpl", "qt", "qt public"), ("ruby", "ruby", "ruby"), ("sspl", "server", "server side public"), ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal", "universal permissive"), ("vim", "vim", "vim"), ("w3c", "w3c", "w3c software"), ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11"), ("zlib", "zlib", "zlib(?: libpng)?"), ("zpl", "zope", "zope public"),
]
#: Priority (0 first), weight and form of a statement; {} is the family's name and = marks the window's middle word.
FORMS = [
    (0, 1.0, "spdx =license identifier {}"), (1, 0.95, "=licen[cs]ed under (?:the )?(?:terms of )?(?:an? |the )?{}(?: licen[cs]e)?(?: v(?:ersion)? ?[0-9](?: [0-9])?)?"),
    (1, 0.9, "(?:released|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:an? |the )?{} =licen[cs]e"),
    (2, 0.6, "{} =(?:licen[cs]es?|lizenz)"), (2, 0.6, "=(?:licence|licencia|licenza|licenca) (?:publique |pública )?{}"),
]
#: Label, keyword and name of the families that a notice can name without the word "license".
SHORT_NAMES = [family for family in FAMILIES if family[1] in {
    "affero", "agpl", "bsd", "cc0", "cc", "creative", "noncommercial", "nc", "nd", "sa", "sharealike", "cecill", "general", "gpl", "lesser",
    "lgpl", "mit", "unlicense", "wtfpl", "zlib"}] + [
    ("apache", "apache", "apache(?: software)? v?(?:ersion )?[12](?: [01])?"), ("busl", "busl", "busl"), ("cddl", "cddl", "cddl"), ("epl", "epl", "epl"),
    ("eupl", "eupl", "eupl"), ("fdl", "gfdl", "gfdl"), ("mpl", "mpl", "mplv?[12]?"), ("ofl", "ofl", "ofl"), ("sspl", "sspl", "sspl")]
#: Label, keyword and wording of the licenses whose own text may not hold the word "license".
BODIES = [
    ("mit", "hereby", "permission is hereby granted free of =charge(?! to any person (?:or organization|obtaining a copy of the font) )"),
    ("bsl", "organization", "permission is hereby granted free of =charge to any person or organization"),
    ("ofl", "font", "permission is hereby granted free of =charge to any person obtaining a copy of the font"),
    ("bsd", "binary", "=redistribution and use in source and binary forms"),
    ("isc", "fee", "permission to use copy modify (?:and )?(?:or )?distribute this software for any =purpose with or without fee"),
    ("hpnd", "documentation", "distribute this software and its documentation for any =purpose (?:and )?without fee is hereby granted"),
    ("postgresql", "agreement", "documentation for any =purpose without fee and without a written agreement"),
    ("zlib", "anyone", "permission is granted to anyone to use this software for any =purpose including commercial applications"),
    ("unlicense", "free", "this is free and =unencumbered software released into the public domain"), ("beerware", "buy", "buy me a =beer in return"),
]
BODY_MIDDLES = ["charge", "redistribution", "purpose", "unencumbered", "beer"]
#: Texts without any of these hold no middle word of a rule.
HINT = rf"(?i)licen[cs]|lizen[sz]|permission|redistribution|unencumbered|\bbeer\b|{GRANTED}\W+under\b"
#: Label, keyword and words of the phrases that always count.
PHRASES = [("mit", "mit", "mit =license"), ("apache", "apache", "apache =license"), ("gpl", "general", "general public =license")]


def rules() -> list[tuple]:
    """(number, keyword, regex, label, priority, weight, basic) for every phrase and every family in every form."""
    listed = [(keyword, words, label, 2, 0.6, True) for label, keyword, words in PHRASES]
    listed += [(keyword, form.replace("{}", name), label, priority, weight, False)
               for label, keyword, name in FAMILIES for priority, weight, form in FORMS]
    notice = f"{GRANTED} =under (?:the )?(?:terms of )?(?:an? |the )?"
    listed += [(keyword, notice + name, label, 2, 0.8, False) for label, keyword, name in SHORT_NAMES]
    listed += [(keyword, words, label, 1, 0.9, False) for label, keyword, words in BODIES]
    return [(number, keyword, f"(?<= ){regex}(?= )", *rest) for number, (keyword, regex, *rest) in enumerate(listed)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every rule's matches: doc_id, label, first and last word (``start``, ``stop``), priority, weight, basic, ``kept``."""
    table = docs.sparkSession.createDataFrame(
        rules(), "number int, keyword string, regex string, label string, priority int, weight double, basic boolean")
    keywords = F.array(*(F.lit(keyword) for keyword in sorted({rule[1] for rule in rules()})))
    words = F.split(F.trim(F.regexp_replace(F.lower(F.col(text)), NOT_WORD, " ")), " ")
    gated = docs.where(F.col(text).rlike(HINT)).select("doc_id", words.alias("words"))
    # Long texts are cut into blocks that overlap by a window, so that no place carries the whole text along.
    firsts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_WORDS))
    blocks = gated.where(F.size("words") > 0).select("doc_id", F.inline(F.transform(firsts, lambda first: F.struct(
        F.greatest(first - REACH, F.lit(0)).alias("before"), first.alias("first"),
        F.slice("words", F.greatest(first - REACH, F.lit(0)) + 1, first - F.greatest(first - REACH, F.lit(0)) + BLOCK_WORDS + REACH).alias("words")))))
    notice = lambda word, i: (word == "under") & F.get("words", i - 1).rlike(f"^{GRANTED}$")
    own = lambda i: (F.col("before") + i >= F.col("first")) & (F.col("before") + i < F.col("first") + BLOCK_WORDS)
    middles = F.filter(F.transform("words", lambda word, i: F.when(
        own(i) & (word.rlike(ANCHOR) | word.isin(BODY_MIDDLES) | notice(word, i)), i)), lambda i: i.isNotNull())
    left = F.greatest(F.col("middle") - REACH, F.lit(0))
    windows = blocks.select("doc_id", "before", "words", F.explode(middles).alias("middle")).select(
        "doc_id", (F.col("before") + left).alias("offset"), F.slice("words", left + 1, F.col("middle") - left).alias("left"),
        F.slice("words", F.col("middle") + 1, F.lit(REACH + 1)).alias("right"))
    line = F.concat(F.lit(" "), F.array_join("left", " "), F.when(F.size("left") > 0, " ").otherwise(""), F.lit("="), F.array_join("right", " "), F.lit(" "))
    around = F.concat("left", "right")
    unversioned = F.transform(around, lambda word: F.regexp_replace(word, "v?[0-9]+$", ""))
    near = windows.select("doc_id", "offset", line.alias("line"), F.explode(F.array_intersect(F.concat(around, unversioned), keywords)).alias("keyword"))
    found = near.join(F.broadcast(table), "keyword").withColumn("at", F.regexp_instr("line", F.col("regex"))).where("at > 0")
    start = F.col("offset") + _spaces(F.expr("substring(line, 1, at - 1)")) - 1
    found = found.withColumn("start", start).withColumn("stop", F.col("start") + _spaces(F.regexp_substr("line", F.col("regex"))))
    found = found.select("doc_id", "number", "label", "priority", "weight", "basic", "start", "stop").distinct()
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("stop"), "priority", "number").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for priority in sorted({form[0] for form in FORMS}):
        reach = F.max(F.when(~F.col("basic") & (F.col("priority") <= priority), F.col("stop"))).over(before)
        covered = F.when(F.col("priority") == priority, F.coalesce(reach >= F.col("stop"), F.lit(False))).otherwise(covered)
    return found.withColumn("kept", F.col("basic") | ~covered).drop("number")


def license_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: words, places of the basic phrases, labels and a score from 0 to 1.

    ``n_base``, ``first_word`` and ``last_word`` count and bound the basic phrases (null bounds if none);
    ``labels`` also has those of kept detections. Null texts count as empty. Rows that repeat a doc_id share
    their detections.
    """
    basic = F.when(F.col("basic"), F.col("start"))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    found = detections(docs, text).where("kept").groupBy("doc_id").agg(
        F.count(basic).alias("n_base"), F.min(basic).cast("long").alias("first_word"), F.max(basic).cast("long").alias("last_word"),
        labels(F.when(F.col("basic"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max("weight").alias("score"))
    counted = docs.select("doc_id", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents for license statements."""
    return license_scan(spark.read.parquet(f"{folder}/documents.parquet"))
