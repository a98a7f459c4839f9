"""License scan with ordered signature rules.

A rule is a regular expression over a document's lower-case words, joined by
single spaces, and starts with a fixed word.  That word is its prefilter: only
where a document holds it are the rules that start with it tried, on the few
words that follow.  Detections that lie within a detection of the same or a
higher priority are dropped, so "GNU General Public License version 3" counts
as GPL 3 and not as some unversioned license too.  Base rules always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.text import keyed_texts, words

REACH = 24  # words from a rule's first word that its expression sees

# Phrases that are always reported: label and words.
BASE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

_V = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?"

# License names as they are written out, with the label that each stands for.
NAMES = [
    ("0bsd", "zero clause bsd"), ("afl-3.0", r"academic free license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", rf"gnu affero general public license{_V}3(?: 0)?"), ("agpl", "gnu affero general public license"),
    ("apache-1.1", r"apache(?: software)? license(?: version)? 1 1"), ("apache-2.0", r"apache(?: software)? license(?: version| v)? ?2(?: 0)?"),
    ("apache", r"apache(?: software)? license"), ("apsl-2.0", r"apple public source license(?: version)? 2(?: 0)?"),
    ("artistic-1.0", "artistic license 1 0"), ("artistic-2.0", r"artistic license(?: version)? 2(?: 0)?"),
    ("bsd-2-clause", r"bsd 2 clause(?: simplified)?(?: license)?"), ("bsd-2-clause", "simplified bsd license"),
    ("bsd-3-clause", r"bsd 3 clause(?: new or revised)?(?: license)?"), ("bsd-3-clause", r"new bsd license"),
    ("bsd-4-clause", r"bsd 4 clause(?: original)?(?: license)?"), ("bsd", "bsd(?: style)? license"),
    ("bsl-1.0", r"boost software license(?: version)?(?: 1 0)?"), ("busl-1.1", r"business source license(?: 1 1)?"),
    ("cc0-1.0", r"cc0(?: 1 0)?(?: universal)?"), ("cc-by-2.0", r"creative commons attribution 2 0"),
    ("cc-by-3.0", r"creative commons attribution 3 0"), ("cc-by-4.0", r"creative commons attribution 4 0"),
    ("cc-by-nc", r"creative commons attribution non ?commercial"), ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike"), ("cc-by-nd", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", r"creative commons attribution share ?alike"), ("cc-by-3.0", "cc by 3 0"), ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-nc", "cc by nc"), ("cc-by-nc-nd", "cc by nc nd"), ("cc-by-nc-sa", "cc by nc sa"), ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"), ("cddl-1.0", r"common development and distribution license(?: version)?(?: 1 0)?"),
    ("cecill", r"cecill(?: free software)? license"), ("cpl-1.0", r"common public license(?: version)?(?: 1 0)?"),
    ("ecl-2.0", r"educational community license(?: version)?(?: 2 0)?"), ("epl-1.0", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", r"eclipse public license(?: version| v)? ?2(?: 0)?"), ("epl", "eclipse public license"),
    ("eupl-1.1", r"european union public licen[cs]e(?: version| v)? ?1 1"), ("eupl-1.2", r"european union public licen[cs]e(?: version| v)? ?1 2"),
    ("fdl-1.3", r"gnu free documentation license(?: version)? 1 3"), ("fdl", "gnu free documentation license"),
    ("gpl-2.0", rf"gnu general public license{_V}2(?: 0)?"), ("gpl-3.0", rf"gnu general public license{_V}3(?: 0)?"),
    ("gpl-any", "gnu general public license"), ("gpl-2.0", "gplv2"), ("gpl-3.0", "gplv3"), ("isc", "isc license"),
    ("lgpl-2.0", rf"gnu library general public license{_V}2(?: 0)?"), ("lgpl-2.1", rf"gnu lesser general public license{_V}2 1"),
    ("lgpl-3.0", rf"gnu lesser general public license{_V}3(?: 0)?"), ("lgpl", r"gnu (?:lesser|library) general public license"),
    ("lppl-1.3", r"latex project public license(?: version)? 1 3c?"), ("mit", "mit(?: expat)? license"), ("mit", "expat license"),
    ("mpl-1.1", r"mozilla public license(?: version| v)? ?1 1"), ("mpl-2.0", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl", "mozilla public license"), ("ms-pl", "microsoft public license"), ("ms-rl", "microsoft reciprocal license"),
    ("ncsa", r"university of illinois ncsa open source license"), ("odbl-1.0", r"open database license"),
    ("ofl-1.1", r"sil open font license(?: version)?(?: 1 1)?"), ("openssl", "openssl license"), ("osl-3.0", r"open software license(?: version| v)? ?3(?: 0)?"),
    ("php-3.01", r"php license(?: version)?(?: 3 01)?"), ("postgresql", "postgresql license"), ("psf-2.0", "python software foundation license"),
    ("public-domain", "public domain dedication"), ("qpl-1.0", "q public license"), ("ruby", "ruby license"), ("sspl-1.0", "server side public license"),
    ("unicode", "unicode license agreement"), ("unlicense", "unlicense"), ("upl-1.0", "universal permissive license"),
    ("vim", "vim license"), ("w3c", "w3c software(?: notice and)? license"), ("wtfpl", "wtfpl"), ("x11", "x11 license"),
    ("zlib", "zlib(?: libpng)? license"), ("zpl-2.1", "zope public license"),
]
# Further licenses, written out.
NAMES += [
    ("aladdin", "aladdin free public license"), ("apl-1.0", "adaptive public license"), ("bittorrent", "bittorrent open source license"),
    ("bsd-1-clause", r"bsd 1 clause(?: license)?"), ("bsd-3-clause", "revised bsd license"), ("bsd-3-clause", "modified bsd license"),
    ("bsd-3-clause-clear", "clear bsd license"), ("bsd-2-clause", "freebsd license"), ("beerware", r"beer ?ware license"),
    ("blueoak-1.0.0", r"blue oak model license(?: 1 0 0)?"), ("cal-1.0", "cryptographic autonomy license"),
    ("cdla-permissive", r"community data license agreement permissive"), ("cdla-sharing", "community data license agreement sharing"),
    ("cnri-python", "cnri open source license agreement"), ("commons-clause", "commons clause license condition"),
    ("condor-1.1", "condor public license"), ("cpal-1.0", "common public attribution license"), ("cpol", "code project open license"),
    ("curl", "curl license"), ("d-fsl", "deutsche freie software lizenz"), ("ecos-2.0", r"ecos license(?: version 2 0)?"),
    ("efl-2.0", "eiffel forum license"), ("elastic-2.0", r"elastic license(?: version| v)? ?2(?: 0)?"), ("elastic", "elastic license"),
    ("eudatagrid", "eu datagrid software license"), ("fair", "fair license"), ("frameworx-1.0", "frameworx open license"),
    ("freetype", r"freetype (?:project )?license"), ("fsl-1.1", "functional source license"), ("gfdl-1.2", r"gnu free documentation license(?: version)? 1 2"),
    ("hippocratic", "hippocratic license"), ("hpnd", "historical permission notice and disclaimer"), ("ibm-pl-1.0", "ibm public license"),
    ("icu", "icu license"), ("ijg", "independent jpeg group license"), ("imagemagick", "imagemagick license"), ("intel", "intel open source license"),
    ("ipa", "ipa font license"), ("json", "json license"), ("libpng", "libpng license"), ("lpl-1.02", "lucent public license"),
    ("llama", r"llama(?: [23](?: [0-9])?)? community license(?: agreement)?"), ("mit-0", "mit no attribution"), ("motosoto", "motosoto open source license"),
    ("mulanpsl-2.0", r"mulan permissive software license(?: version| v)? ?2"), ("nasa-1.3", "nasa open source agreement"),
    ("naumen", "naumen public license"), ("netcdf", "netcdf license"), ("nokia", "nokia open source license"), ("nposl-3.0", "non profit open software license"),
    ("npl-1.1", "netscape public license"), ("oclc-2.0", "oclc research public license"), ("odc-by-1.0", "open data commons attribution license"),
    ("ogl", r"open government licen[cs]e(?: v[1-3])?"), ("oldap-2.8", "openldap public license"), ("opl-1.0", "open publication license"),
    ("openrail", r"open ?rail(?: m)? license"), ("parity", "parity public license"), ("pddl-1.0", "open data commons public domain dedication"),
    ("polyform-noncommercial", "polyform noncommercial license"), ("polyform-small-business", "polyform small business license"),
    ("prosperity", "prosperity public license"), ("rpl-1.5", "reciprocal public license"), ("rpsl-1.0", "realnetworks public source license"),
    ("sgi-b-2.0", "sgi free software license b"), ("simpl-2.0", "simple public license"), ("sissl", "sun industry standards source license"),
    ("sleepycat", "sleepycat license"), ("spl-1.0", "sun public license"), ("tcl", r"tcl(?: tk)? license"), ("ucl-1.0", "upstream compatibility license"),
    ("vsl-1.0", "vovida software license"), ("watcom-1.0", "sybase open watcom public license"), ("wxwindows", "wxwindows library licen[cs]e"),
    ("xfree86", "xfree86 license"), ("xnet", "x net license"), ("zend-2.0", "zend license"),
]
# Short forms, which mean a license only where something like "License:" or "released under" comes before them.
SHORT_FORMS = [
    ("0bsd", "0bsd"), ("agpl-3.0", r"agpl ?v?3(?: 0)?(?: only| or later)?"), ("agpl", "agpl"), ("apache-2.0", r"(?:apache|asl)(?: version| v)? ?2(?: 0)?"),
    ("apache", "apache"), ("artistic-2.0", "artistic 2 0"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("bsd", "bsd"),
    ("bsl-1.0", "bsl 1 0"), ("busl-1.1", "busl 1 1"), ("cc0-1.0", "cc0(?: 1 0)?"), ("cc-by-4.0", "cc by 4 0"), ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("cddl-1.0", "cddl(?: 1 0)?"), ("epl-1.0", "epl ?v?1(?: 0)?"), ("epl-2.0", "epl ?v?2(?: 0)?"), ("eupl-1.2", "eupl(?: 1 2)?"),
    ("gpl-2.0", r"(?:gnu )?gpl(?: version)? ?v?2(?: 0)?(?: only| or later)?"), ("gpl-3.0", r"(?:gnu )?gpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl-any", "(?:gnu )?gpl"), ("isc", "isc"), ("lgpl-2.1", r"(?:gnu )?lgpl(?: version)? ?v?2 1(?: only| or later)?"),
    ("lgpl-3.0", r"(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"), ("lgpl", "(?:gnu )?lgpl"), ("mit", "mit"), ("mpl-2.0", "mpl ?v?2(?: 0)?"),
    ("ms-pl", "ms pl"), ("ofl-1.1", "ofl(?: 1 1)?"), ("proprietary", "proprietary"), ("proprietary", "unlicensed"), ("proprietary", "see license in"),
    ("public-domain", "public domain"), ("psf-2.0", "psf(?: 2 0)?"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("zlib", "zlib"),
]
# Fields of manifests, package classifiers and headings that name a license.
FIELDS = ["license(?: expression| type| id| name)?", "licence", "licensed(?: under)?"]
# Sentences that put a text under a license, by their first word.
NOTICES = [f"{verb} under(?: the)?(?: terms(?: and conditions)? of)?(?: the)?" for verb in (
    "licensed", "released", "distributed", "available", "published")]
# Clauses of license texts and of notices that reserve rights.
CLAUSES = [
    ("proprietary", "confidential and proprietary"), ("proprietary", "proprietary and confidential"),
    ("proprietary", "unauthorized copying of this"), ("mit", "permission is hereby granted free of charge to any person"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use in source and binary forms"), ("reserved-some", "some rights reserved"),
    ("apache", "unless required by applicable law or agreed to in writing software"), ("apache", "you may not use this file except in compliance with"),
    ("gpl-any", "this program is free software you can redistribute it and or modify it"), ("lgpl", "this library is free software you can redistribute it"),
    ("gpl-any", "everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("bsd", "neither the name of(?: [^ ]+){1,8} nor the names of its contributors"), ("bsd-4-clause", "all advertising materials mentioning features or use of this software"),
    ("mpl", "this source code form is subject to the terms of"), ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining"),
    ("zlib", "altered source versions must be plainly marked as such"), ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck you want to"), ("beerware", "if we meet some day and you think this stuff is worth it"),
    ("public-domain", "released into the public domain"), ("public-domain", "no rights reserved"), ("no-warranty", "provided as is without warranty of any kind"),
    ("proprietary", "do not distribute without permission"), ("proprietary", "no part of this publication may be reproduced"),
    ("proprietary", "for internal use only"), ("evaluation", "for evaluation purposes only"), ("noncommercial", "for non ?commercial use only"),
    ("noncommercial", "free for (?:personal|academic|educational) use"), ("public-domain", "dedicated to the public domain"), ("copyright", r"copyright(?: c)? (?:19|20)[0-9]{2}"),
]
# Priority of each kind of rule, and how surely it tells that the text is under the license.
PRIORITIES = {"spdx": (4, 1.0), "notice": (3, 0.9), "clause": (2, 0.8), "name": (2, 0.6), "base": (1, 0.5)}


def signature_rules() -> list[tuple[str, str, str, str]]:
    """``(keyword, expression, label, kind)``: names alone and in each notice, short forms behind fields and notices, SPDX tags, clauses, base phrases."""
    found = [("name", label, name) for label, name in NAMES]
    found += [("notice", label, f"{notice} {name}") for notice in NOTICES for label, name in NAMES + SHORT_FORMS]
    found += [("notice", label, f"{field} {name}") for field in FIELDS for label, name in SHORT_FORMS]
    found += [("spdx", label, "spdx license identifier " + label.replace("-", " ").replace(".", " "))
              for label in dict.fromkeys(label for label, _ in NAMES)]
    found += [("clause", *clause) for clause in CLAUSES] + [("base", *phrase) for phrase in BASE_PHRASES.items()]
    keyword = lambda expression: expression.split(" ")[0].split("(")[0]
    return [(keyword(e), f"^{e}(?= |$)", label, kind) for kind, label, e in found]


def _rules(spark: SparkSession) -> DataFrame:
    rows = [(*rule, *PRIORITIES[rule[3]]) for rule in signature_rules()]
    return spark.createDataFrame(rows, "keyword string, expression string, label string, kind string, priority int, weight double")


def license_detections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, detections)`` for every row of ``docs``.

    ``detections`` holds ``(start, end, label, kind, weight)``, places counted in
    words from 0 and sorted.  It is empty for texts without a license, empty and
    NULL texts.  Rows that repeat a key are reported together.
    """
    rules = _rules(docs.sparkSession)
    keywords = sorted({rule[0] for rule in signature_rules()})
    lists = keyed_texts(docs, id_col, text_col).select("id", words(F.col("text")).alias("w"))
    place = lambda keyword, start, ahead: F.struct(
        keyword.alias("keyword"), start.alias("start"), ahead.alias("ahead"))
    tried = F.array_compact(F.transform("w", lambda word, i: F.when(
        word.isin(keywords), place(word, i, F.array_join(F.slice("w", i + 1, REACH), " ")))))
    # One place without a keyword stands for the document itself.
    itself = F.array(place(F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("string")))
    places = lists.select("id", F.size("w").cast("long").alias("n_words"),
                          F.explode_outer(F.concat(itself, tried)).alias("p")).select("id", "n_words", "p.*")
    # The rules are a fixed list of a few hundred, so every task gets them.
    found = (places.join(F.broadcast(rules), "keyword", "left")
             .withColumn("hit", F.expr("regexp_extract(ahead, expression, 0)"))
             .withColumn("end", F.when(F.col("hit") != "", F.col("start") + F.size(F.split("hit", " ")))))
    order = Window.partitionBy("id").orderBy("start", F.desc("end"), F.desc("priority"), "label").rowsBetween(
        Window.unboundedPreceding, -1)
    levels = sorted({p for p, _ in PRIORITIES.values()})
    reach = F.coalesce(*[F.when(F.col("priority") == p, F.max(F.when(F.col("priority") >= p, F.col("end"))).over(order))
                         for p in levels], F.lit(0))
    kept = (found.where(F.col("keyword").isNull() | F.col("end").isNotNull()).withColumn("reach", reach)
            .where(F.col("keyword").isNull() | (F.col("kind") == "base") | (F.col("reach") < F.col("end"))))
    detection = F.when(F.col("end").isNotNull(), F.struct("start", "end", "label", "kind", "weight"))
    return kept.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_list(detection)).alias("detections")
    ).withColumnRenamed("id", id_col)
