"""License detection rules based on SPDX tags, URLs, distinctive license text and names.

Patterns match normalised text: lowercase words separated by single spaces, so "GPL-2.0+" becomes ``gpl 2 0``. Every
match must contain one of the rule's keywords as a whole word. Labels are lowercase SPDX identifiers where available,
or the license family name if the text specifies no version.
"""

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. ``priority`` (1-100) is also the confidence. Unlabelled rules only suppress weaker matches."""

    priority: int
    label: str | None
    keywords: str
    pattern: str
    is_base: bool = False


DENIAL = 100
TAG = 99
WORDING = 95
VERSIONED = 90
NAMED = 75
PHRASE = 50
HINT = 30

_LICENSE = "licen[cs]e"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
SPDX_TAG = "spdx license identifier"
_BSD_PREAMBLE = "redistribution and use in source and binary forms"
_CLAUSE_GAP = "(?: [^ ]+){1,110}?"
_PUBLISHED_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"


def _version_number_pattern(version: str) -> str:
    """Build a regex for a version number. A trailing ".0" may be omitted unless another minor version follows."""
    digits = version.replace(".", " ")
    return f"{digits[:-2]}(?: 0|(?! [1-9] ))" if version.endswith(".0") else digits


def _version(version: str) -> str:
    """Build a regex for the version after a license name, such as "version 2", "v2.0" or "2.0"."""
    return f"(?:version |ver |v |v)?{_version_number_pattern(version)}"


# Phrases that are always reported, even when they overlap a more specific detection.
_BASE_PATTERNS = [
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
]

# Mentions that do not grant a license, used to suppress false positives.
_NEGATION_PATTERNS = [
    (None, "under", f"(?:not|never|no longer) {_LICENSED_UNDER}[^ ]+"),
    (None, "incompatible", "incompatible with (?:the )?[^ ]+"),
    (None, "domain", "not (?:yet )?in the public domain"),
    (None, "domain", "public domain (?:names?|registry|suffix)"),
]

# Excerpts from license texts and standard notices.
_LICENSE_TEXT_PATTERNS = [
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "agpl-3.0",
        "remotely",
        "users interacting with it remotely through a computer network",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE} you may obtain",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic-1.0",
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    (
        "artistic-2.0",
        "artistic",
        "copyright holder maintains some artistic control over the development",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "blueoak-1.0.0",
        "protecting",
        "as much permission to work with this software as possible while protecting",
    ),
    ("bsd", "redistribution", _BSD_PREAMBLE),
    (
        "bsd-2-clause",
        "redistribution",
        f"{_BSD_PREAMBLE}{_CLAUSE_GAP} with the distribution this software is",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"{_BSD_PREAMBLE}{_CLAUSE_GAP} be used to endorse or promote",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        f"{_BSD_PREAMBLE}{_CLAUSE_GAP} all advertising materials{_CLAUSE_GAP} promote products",
    ),
    (
        "bsl-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "busl-1.1",
        "anniversary",
        "on the change date or the fourth anniversary of the first publicly available",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    ("cddl", "cddl", "cddl header (?:start|end)"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "ftl",
        "freetype",
        "this file is part of the freetype project and may only be used",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "hpnd",
        "supporting",
        "that copyright notice and this permission notice appear in supporting documentation",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright notice",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "nist-pd",
        "nist",
        "works of nist employees are not subject to copyright protection",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("ogl-uk", "sector", "contains public sector information"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "tcl",
        "authors",
        "the authors hereby grant permission to use copy modify distribute and license this",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "us-government",
        "government",
        "(?:a )?work of the (?:united states|u s|us) (?:federal )?government",
    ),
    ("vim", "charityware", "vim is charityware"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# License URLs. Creative Commons license URLs are generated from the CC tables below.
_URL_PATTERNS = [
    ("agpl", "agpl", "gnu org licenses agpl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero 1 0"),
    ("cecill", "cecill", "cecill info licences"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gpl", "gnu org (?:licenses(?: old licenses)?|copyleft) gpl"),
    ("isc", "opensource", "opensource org licenses? isc"),
    (
        "lgpl",
        "lgpl lesser",
        "gnu org (?:licenses(?: old licenses)? lgpl|copyleft lesser)",
    ),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "mit", "opensource org licenses? mit|mit license org"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark 1 0"),
    ("unicode", "unicode", "unicode org (?:license|copyright)"),
    ("unlicense", "unlicense", "unlicense org"),
    ("w3c", "w3", "w3 org consortium legal"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# Versioned licenses: (family, keywords, name pattern, abbreviation, versions).
_FAMILIES = [
    ("afl", "academic", f"academic free {_LICENSE}", "afl", "1.1 1.2 2.1 2.0 3.0"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", "apache", "1.1 1.0 2.0"),
    ("apsl", "apple", f"apple public source {_LICENSE}", "apsl", "1.1 1.2 2.0"),
    (
        "artistic",
        "artistic",
        f"artistic {_LICENSE}(?= v| [0-9])",
        "artistic",
        "1.0 2.0",
    ),
    ("blueoak", "oak", f"blue oak model {_LICENSE}", "blueoak", "1.0.0"),
    ("bsl", "boost", f"boost software {_LICENSE}", "bsl", "1.0"),
    ("busl", "business", f"business source {_LICENSE}", "busl", "1.1"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {_LICENSE}",
        "cddl",
        "1.1 1.0",
    ),
    (
        "cdla-permissive",
        "permissive",
        "community data license agreement permissive",
        "cdla permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "sharing",
        "community data license agreement sharing",
        "cdla sharing",
        "1.0",
    ),
    (
        "cecill",
        "cecill",
        f"cecill (?:free software )?{_LICENSE}|licence cecill",
        "cecill",
        "1.1 2.1 2.0",
    ),
    ("cern-ohl", "cern", f"cern open hardware {_LICENSE}", "cern ohl", "1.1 1.2"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}", "cpal", "1.0"),
    ("cpl", "common", f"common public {_LICENSE}", "cpl", "1.0"),
    ("ecl", "educational", f"educational community {_LICENSE}", "ecl", "1.0 2.0"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}", "efl", "1.0 2.0"),
    ("elastic", "elastic", f"elastic {_LICENSE}", "elastic", "2.0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "epl", "1.0 2.0"),
    ("etalab", "ouverte", "licence ouverte(?: open licence)?", "etalab", "2.0"),
    ("eupl", "european", f"european union public {_LICENSE}", "eupl", "1.1 1.2 1.0"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}", "hippocratic", "2.1 3.0"),
    ("ipl", "ibm", f"ibm public {_LICENSE}", "ipl", "1.0"),
    ("lal", "art", f"licence art libre|free art {_LICENSE}", "lal", "1.2 1.3"),
    ("lppl", "latex", f"latex project public {_LICENSE}", "lppl", "1.2 1.3a 1.3c"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "mpl", "1.1 1.0 2.0"),
    (
        "mulanpsl",
        "mulan",
        f"mulan (?:permissive software {_LICENSE}|psl)",
        "mulanpsl",
        "1.0 2.0",
    ),
    ("nasa", "nasa", "nasa open source agreement", "nasa", "1.3"),
    ("npl", "netscape", f"netscape public {_LICENSE}", "npl", "1.1 1.0"),
    ("odbl", "database", f"open database {_LICENSE}", "odbl", "1.0"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}", "odc by", "1.0"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}", "ofl", "1.1 1.0"),
    ("ogl-uk", "government", f"open government {_LICENSE}", "ogl uk", "1.0 2.0 3.0"),
    ("oldap", "openldap", f"openldap public {_LICENSE}", "oldap", "2.8"),
    ("osl", "software", f"open software {_LICENSE}", "osl", "1.0 2.1 2.0 3.0"),
    (
        "pddl",
        "dedication",
        f"public domain dedication (?:and )?{_LICENSE}",
        "pddl",
        "1.0",
    ),
    ("php", "php", f"php {_LICENSE}", "php", "3.01"),
    (
        "polyform-noncommercial",
        "polyform",
        f"polyform noncommercial {_LICENSE}",
        "polyform noncommercial",
        "1.0.0",
    ),
    ("psf", "python", f"python software foundation {_LICENSE}", "psf", "2.0"),
    ("qpl", "q", f"q public {_LICENSE}", "qpl", "1.0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}", "rpl", "1.1 1.5"),
    ("spl", "sun", f"sun public {_LICENSE}", "spl", "1.0"),
    ("sspl", "server", f"server side public {_LICENSE}", "sspl", "1.0"),
    ("upl", "permissive", f"universal permissive {_LICENSE}", "upl", "1.0"),
    ("zpl", "zope", f"zope public {_LICENSE}", "zpl", "2.1 2.0"),
]

# GNU licenses, whose notices may have an "or later" clause: (abbreviation, keywords, name pattern, versions).
_GNU_FAMILIES = [
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)", "1.0 3.0"),
    (
        "lgpl",
        "lesser library",
        f"(?:lesser|library) (?:general public {_LICENSE}|gpl)",
        "2.1 2.0 3.0",
    ),
    ("gpl", "general", f"general public {_LICENSE}", "1.0 2.0 3.0"),
    ("gfdl", "documentation", f"free documentation {_LICENSE}", "1.1 1.2 1.3"),
]

# Creative Commons condition patterns keyed by code, followed by the valid combinations and versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_LICENSES = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# Licenses identified by name alone. Their labels are also recognised in SPDX tags.
_NAME_PATTERNS = [
    ("0bsd", "0bsd bsd", "0bsd|(?:zero|0) clause bsd|bsd zero clause"),
    ("aladdin", "aladdin", f"aladdin free public {_LICENSE}"),
    ("beerware", "beerware ware", f"beer ?ware {_LICENSE}"),
    ("bitstream-vera", "bitstream", f"bitstream vera (?:fonts? )?{_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause-patent", "patent", f"bsd (?:2 clause )?(?:plus )?patent {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd 3 clause|(?:3 clause|three clause|new|modified) bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd 4 clause|(?:4 clause|four clause|original) bsd)(?: {_LICENSE})?",
    ),
    (
        "cc0-1.0",
        "cc0 cc commons",
        "(?:cc0|cc zero|creative commons (?:zero|cc0))(?: 1 0)?(?: universal)?",
    ),
    ("curl", "curl", f"curl {_LICENSE}"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        "datenlizenz deutschland namensnennung (?:version )?2 0",
    ),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("erlpl-1.1", "erlang", f"erlang public {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("info-zip", "zip", f"info zip {_LICENSE}"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSED_UNDER}isc"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("miros", "miros", f"miros {_LICENSE}"),
    (
        "mit",
        "mit expat",
        f"(?:mit|expat) (?:style )?{_LICENSE}d?|{_LICENSED_UNDER}mit(?: {_LICENSE})?|{_LICENSE} mit",
    ),
    ("mit-0", "mit", f"(?:{_LICENSED_UNDER})?mit (?:no attribution|0 {_LICENSE})"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("ngpl", "nethack", f"nethack general public {_LICENSE}"),
    ("ntp", "ntp", f"ntp {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}|same terms as ruby"),
    ("sendmail", "sendmail", f"sendmail {_LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("watcom-1.0", "watcom", f"open watcom public {_LICENSE}"),
    ("wtfpl", "wtfpl want", f"wtfpl|do what the [^ ]+ you want to public {_LICENSE}"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
]

# Usage terms that do not name a specific license, plus license exceptions and additional clauses.
_STATEMENT_PATTERNS = [
    ("artistic", "perl", "under the same terms as perl(?: itself)?"),
    ("autoconf-exception", "autoconf", "autoconf configure script exception"),
    ("bison-exception", "bison", "contains part or all of the bison parser skeleton"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("commons-clause", "commons", "commons clause"),
    (
        "font-exception",
        "font",
        "as a special exception if you create a document which uses this font",
    ),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de)?(?: gnu)?"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:any )?(?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "rights (?:are reserved )?(?:including those )?for text and data mining",
    ),
    ("no-redistribution", "reproduced", "no part of this [^ ]+ may be reproduced"),
    ("no-redistribution", "redistributed", "may not be (?:[^ ]+ ){0,5}redistributed"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:[^ ]+ ){0,2}non ?commercial (?:use|purposes) only",
    ),
    (
        "openrail",
        "openrail rail",
        "(?:creativeml|bigscience|bigcode) open ?rail(?: m)?",
    ),
    ("personal-use", "personal", "for (?:your )?personal use only"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}prohibited",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("proprietary", "property", "licensed materials property of"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    (
        "research-only",
        "research",
        "for (?:academic |educational and )?research (?:use|purposes) only",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|todos os direitos reservados",
    ),
    ("reserved", "riservati", "tutti i diritti riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", "förbehållna", "alla rättigheter förbehållna"),
    ("reserved", "saklıdır", "tüm hakları saklıdır"),
]

# Low-confidence indicators that license terms apply.
_HINT_PATTERNS = [
    ("cc", "commons", "creative commons"),
    ("cc", "reserved", "some rights reserved"),
    ("copyleft", "copyleft", "copyleft"),
    ("copyright", "copyright ©", "(?:copyright (?:c |© )?|© )(?:19|20)[0-9][0-9]"),
    ("free-software", "redistribute", "is free software you can redistribute it"),
    (
        "see-license-file",
        "license licence copying",
        f"(?:see|in) (?:the )?(?:{_LICENSE}|copying) (?:file|txt|md)",
    ),
    ("unknown-license", "under", f"{_LICENSED_UNDER}(?:[^ ]+ ){{1,5}}?{_LICENSE}"),
    ("unknown-license", "spdx", f"{SPDX_TAG} [^ ]+"),
    (
        "used-by-permission",
        "permission",
        "(?:reprinted|reproduced|used) (?:by|with) (?:kind )?permission",
    ),
]


def _words(label: str) -> str:
    return label.replace("-", " ").replace(".", " ")


def _spdx_tag_rule(label: str) -> Rule:
    return Rule(TAG, label, "spdx", f"{SPDX_TAG} {_words(label)}")


def _family_rules() -> Iterator[Rule]:
    for family, keyword, name_pattern, abbrev, versions in _FAMILIES:
        keywords = f"{keyword} {abbrev.split()[0]}"
        for version in versions.split():
            version_pattern = _version(version)
            # An abbreviation plus a number is ambiguous (e.g. the Apache web server), so require licensing context.
            abbrev_pattern = f"{abbrev} {version_pattern} {_LICENSE}|(?:{_LICENSED_UNDER}|{_LICENSE} ){abbrev} {version_pattern}"
            yield Rule(
                VERSIONED,
                f"{family}-{version}",
                keywords,
                f"(?:{name_pattern})(?: {abbrev})? {version_pattern}|{abbrev_pattern}",
            )
            yield _spdx_tag_rule(f"{family}-{version}")
        yield Rule(NAMED, family, keywords, name_pattern)


def _gnu_rules() -> Iterator[Rule]:
    for abbrev, keyword, name_pattern, versions in _GNU_FAMILIES:
        for version in versions.split():
            keywords = f"{keyword} {abbrev} {abbrev}{version[0]} {abbrev}v{version[0]}"
            spaced_pattern = f"(?:{name_pattern}(?: {abbrev})?{_PUBLISHED_BY_FSF}|{abbrev}) {_version(version)}"
            pattern = f"(?:gnu )?(?:{spaced_pattern}|{abbrev}v?{_version_number_pattern(version)})"
            yield Rule(
                VERSIONED, f"{abbrev}-{version}-or-later", keywords, pattern + _OR_LATER
            )
            yield Rule(
                VERSIONED,
                f"{abbrev}-{version}",
                keywords,
                f"{pattern}|{_version(version)} of the gnu {name_pattern}",
            )
            yield from map(
                _spdx_tag_rule, (f"{abbrev}-{version}", f"{abbrev}-{version}-or-later")
            )
        yield Rule(
            NAMED,
            abbrev,
            f"{keyword} {abbrev}",
            f"(?:gnu )?{name_pattern}|(?:gnu |{_LICENSED_UNDER}){abbrev}|{abbrev} {_LICENSE}d?",
        )


def _creative_commons_rules() -> Iterator[Rule]:
    for codes in _CC_LICENSES:
        family = "-".join(["cc", *codes.split()])
        name_pattern = f"(?:cc {codes}|creative commons (?:{' '.join(_CC_CONDITIONS[code] for code in codes.split())}|{codes}))"
        for version in _CC_VERSIONS:
            label = f"{family}-{version}"
            digits = _words(version)
            yield Rule(
                VERSIONED,
                label,
                "cc commons",
                f"{name_pattern}(?: {_LICENSE})? (?:version |v)?{digits}",
            )
            yield Rule(
                WORDING,
                label,
                "creativecommons",
                f"creativecommons org licenses {codes} {digits}",
            )
        yield Rule(NAMED, family, "cc commons", name_pattern)


RULES = (
    *(Rule(PHRASE, *row, is_base=True) for row in _BASE_PATTERNS),
    *(Rule(DENIAL, *row) for row in _NEGATION_PATTERNS),
    *(_spdx_tag_rule(label) for label, _, _ in _NAME_PATTERNS),
    *(Rule(WORDING, *row) for row in _LICENSE_TEXT_PATTERNS + _URL_PATTERNS),
    *_gnu_rules(),
    *_creative_commons_rules(),
    *_family_rules(),
    *(Rule(NAMED, *row) for row in _NAME_PATTERNS + _STATEMENT_PATTERNS),
    *(Rule(HINT, *row) for row in _HINT_PATTERNS),
)
