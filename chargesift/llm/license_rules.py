"""Licence detection rules, ordered from the strongest evidence to the weakest.

Patterns match whole lower-case words separated by single spaces, so "Version 2.0" is normalized to
"version 2 0". Every match of a pattern contains at least one of its keywords.
"""

from typing import NamedTuple, Self


class LicenseSignature(NamedTuple):
    """A rule applied to texts containing any of its space-separated ``keywords``. ``priority`` is from 1 to 100."""

    label: str
    keywords: str
    pattern: str
    priority: int
    pinned: bool = False

    @classmethod
    def of_phrase(cls, label: str, phrase: str, priority: int = 70) -> Self:
        """Create a pinned rule that reports every occurrence of a plain phrase, regardless of overlaps."""
        return cls(label, max(phrase.split(), key=len), phrase, priority, pinned=True)


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_SPDX = "spdx license identifier"
_OSI = "opensource org licenses?"
_CC_URL = "creativecommons org licenses"
_CC = "creative commons (?:licen[cs]e )?attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_GNU = "(?:gnu )?"
_GPL = f"general public {_LICENSE}"
_FSF_CLAUSE = "(?:as published by the free software foundation (?:either )?)?"

# Excerpts from licence texts, as (label, keywords, pattern).
_LICENSE_TEXT_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-2",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    ("gpl-3", "copyleft", f"gnu {_GPL} is a free copyleft license for software"),
    (
        "agpl-3",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-2.1",
        "designated",
        f"the lesser {_GPL} applies to some specially designated software",
    ),
    (
        "lgpl-3",
        "incorporates",
        f"lesser {_GPL} incorporates the terms and conditions of version 3",
    ),
    (
        "mpl-2",
        "mozilla",
        f"source code form is subject to the terms of the mozilla public {_LICENSE}",
    ),
    (
        "mpl-2",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "eclipse",
        f"accompanying program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "bsl-1",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "that copyright notice and this permission notice appear in supporting documentation",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("gfdl", "invariant", "with (?:no|the) invariant sections"),
    (
        "sleepycat",
        "accompanied",
        "must be accompanied by information on how to obtain complete source code",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2",
        "hosted",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    ("unicode", "unicode", "any person obtaining a copy of the unicode data files"),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s|us) (?:federal )?government",
    ),
)

# SPDX identifiers and licence URLs.
_IDENTIFIER_RULES = (
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("apache-2", "spdx", f"{_SPDX} apache 2 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("gpl-2", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-3", "spdx", f"{_SPDX} gpl 3 0"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3", "spdx", f"{_SPDX} lgpl 3 0"),
    ("agpl-3", "spdx", f"{_SPDX} agpl 3 0"),
    ("mpl-2", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2", "spdx", f"{_SPDX} epl 2 0"),
    ("bsl-1", "spdx", f"{_SPDX} bsl 1 0"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("custom", "licenseref", rf"{_SPDX} licenseref \w+"),
    ("mit", "opensource", f"{_OSI} mit"),
    ("mit", "org", "mit license org"),
    ("isc", "opensource", f"{_OSI} isc"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("php", "php", "php net license"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# Licence names that specify a version or variant.
_EXACT_NAME_RULES = (
    ("mit", "under", f"under (?:the |an? )?(?:terms of the )?mit {_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("apache-2", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2", "apache apache2", f"apache(?: v?2|2)(?: 0)? {_LICENSE}d?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("agpl-3", "affero", f"{_GNU}affero {_GPL} {_FSF_CLAUSE}{_VERSION}3"),
    ("agpl-3", "agpl agplv3 agpl3", "agpl ?v?3"),
    ("lgpl-3", "lesser", f"{_GNU}lesser {_GPL} {_FSF_CLAUSE}{_VERSION}3"),
    ("lgpl-3", "lgpl lgplv3 lgpl3", "lgpl ?v?3"),
    ("lgpl-2.1", "lesser", f"{_GNU}lesser {_GPL} {_FSF_CLAUSE}{_VERSION}2 1"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", "lgpl ?v?2 1"),
    (
        "lgpl-2",
        "library lesser",
        f"{_GNU}(?:library|lesser) {_GPL} {_FSF_CLAUSE}{_VERSION}2",
    ),
    ("gpl-3", "general", f"{_GNU}{_GPL} {_FSF_CLAUSE}{_VERSION}3"),
    ("gpl-3", "gpl gplv3 gpl3", "gpl(?: version | ?v?)3"),
    ("gpl-3", "general", f"version 3 of the gnu {_GPL}"),
    ("gpl-2", "general", f"{_GNU}{_GPL} {_FSF_CLAUSE}{_VERSION}2"),
    ("gpl-2", "gpl gplv2 gpl2", "gpl(?: version | ?v?)2"),
    ("gpl-2", "general", f"version 2 of the gnu {_GPL}"),
    ("gpl-1", "general", f"{_GNU}{_GPL} {_FSF_CLAUSE}{_VERSION}1"),
    ("gfdl-1.3", "documentation", f"free documentation {_LICENSE} {_VERSION}1 3"),
    ("gfdl-1.2", "documentation", f"free documentation {_LICENSE} {_VERSION}1 2"),
    ("mpl-2", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}2 0"),
    ("epl-1", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION}1 1"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION}1 1"),
    ("cddl-1", "cddl", f"cddl {_VERSION}1 0"),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("artistic-1", "artistic", f"artistic {_LICENSE} {_VERSION}1(?: 0)?"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd {_LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        "(?:cdla|community data license agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("ogl-canada", "government", "open government licence canada"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    (
        "cc0",
        "cc0 commons",
        f"cc0 (?:1 0|{_LICENSE}|public domain)|creative commons (?:zero|cc0)",
    ),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by", "commons", _CC),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:attribution|paternité) pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
)

# Licence names with no version specified, and licences that have only one version.
_NAME_RULES = (
    ("mit", "license licence licensed licenced", f"(?:mit|expat) {_LICENSE}d?"),
    (
        "mit",
        "license licence licencia lizenz",
        "(?:licen[cs]e|licencia) mit|unter der mit lizenz",
    ),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("agpl", "affero", f"{_GNU}affero (?:gpl|{_GPL})"),
    ("lgpl", "lesser library", f"{_GNU}(?:lesser|library) (?:gpl|{_GPL})"),
    ("gpl", "general", f"{_GNU}{_GPL}"),
    ("gpl", "publique", "licence publique générale gnu"),
    ("gpl", "pública", "licencia pública general (?:de )?gnu"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause (?:{_LICENSE}|restriction)"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}|same terms as ruby"),
    ("artistic", "perl", f"same terms as perl(?: 5)? itself|perl artistic {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nosa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document |notice and )?{_LICENSE}",
    ),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    ("mulan-psl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        "(?:creativeml|bigscience|bigcode) (?:open ?rail|rail)",
    ),
    ("unlicense", "unlicense", "the unlicense"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("ogl-uk", "government", "open government licence"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
)

# Rights reservations and usage restrictions.
_RIGHTS_RESERVED_RULES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e|É)serv(?:é|e|É)s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution) (?:\w+ ){0,9}prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \w+ may be reproduced"),
    (
        "proprietary",
        "permission",
        r"may not be (?:copied|reproduced|distributed) (?:\w+ ){0,12}permission",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning|artificial)",
    ),
    (
        "no-ai-training",
        "mining",
        "rights (?:are )?reserved including those for text and data mining",
    ),
)

# Generic mentions of a licence family.
_MENTION_RULES = (
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("odbl", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
)

_RULES_BY_PRIORITY = {
    95: _LICENSE_TEXT_RULES,
    90: _IDENTIFIER_RULES,
    80: _EXACT_NAME_RULES,
    60: _NAME_RULES,
    50: _RIGHTS_RESERVED_RULES,
    30: _MENTION_RULES,
}

SIGNATURES = tuple(
    LicenseSignature(*rule, priority)
    for priority, rules in _RULES_BY_PRIORITY.items()
    for rule in rules
)
