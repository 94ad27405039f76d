"""Signature rules for license texts and notices.

All rules are regular expressions over lower-case words parted by single spaces.

A license is mentioned by name: it has a label, a keyword that every mention holds,
and the ways its name is written. Each name is combined with each phrasing in which
licenses are granted or mentioned; the phrasing decides how sure a rule is.

A license's own text is known by a sentence that sets it apart from the others here.
Where one license continues another's sentence, its rule reaches further and so covers
the shorter detection.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int  # the lower, the more it counts
    confidence: float
    #: Every match holds one of these somewhere; by default, anything may match.
    cues: tuple[str, ...] = ("",)


#: label, keyword, names
LICENSES = [
    ("0bsd", "0bsd", ["0bsd"]),
    ("0bsd", "bsd", ["bsd zero clause"]),
    ("afl", "academic", ["academic free"]),
    ("agpl-3", "affero", ["(?:gnu )?affero general public(?: license)?(?: version| v)? ?3"]),
    ("agpl-3", "agpl", ["agpl ?v?3(?: 0)?"]),
    ("apache-1.1", "apache", ["apache(?: software)?(?: license)?(?: version| v)? 1 1"]),
    ("apache-2", "apache", ["apache(?: license)?(?: version| v)? ?2(?: 0)?", "apache2"]),
    ("artistic-2", "artistic", ["artistic(?: license)?(?: version)? 2(?: 0)?"]),
    ("bsd-2-clause", "bsd", ["bsd 2 clause", "2 clause bsd", "simplified bsd"]),
    ("bsd-2-clause", "freebsd", ["freebsd"]),
    ("bsd-3-clause", "bsd", ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"]),
    ("bsd-4-clause", "bsd", ["bsd 4 clause", "4 clause bsd", "original bsd"]),
    ("bsl-1", "boost", ["boost software(?: license)?(?: version)?(?: 1 0)?"]),
    ("bsl-1.1", "business", ["business source(?: license)?(?: version)?(?: 1 1)?"]),
    ("cc0", "cc0", ["cc0(?: 1 0)?(?: universal)?"]),
    ("cc-by", "by", ["(?:cc|creative commons) by(?: [1-4] [05])?(?! nc| nd| sa)"]),
    ("cc-by", "attribution", ["creative commons attribution(?: [1-4] [05])?(?! non| no| share)"]),
    ("cc-by-nc", "nc", ["(?:cc|creative commons) by nc(?: [1-4] [05])?(?! nd| sa)"]),
    ("cc-by-nc", "noncommercial", ["creative commons attribution noncommercial(?! no| share)"]),
    ("cc-by-nc-nd", "nc", ["(?:cc|creative commons) by nc nd(?: [1-4] [05])?"]),
    ("cc-by-nc-sa", "nc", ["(?:cc|creative commons) by nc sa(?: [1-4] [05])?"]),
    ("cc-by-nd", "nd", ["(?:cc|creative commons) by nd(?: [1-4] [05])?"]),
    ("cc-by-sa", "sa", ["(?:cc|creative commons) by sa(?: [1-4] [05])?"]),
    ("cc-by-sa", "sharealike", ["creative commons attribution sharealike(?: [1-4] [05])?"]),
    ("cddl", "cddl", ["cddl(?: 1 [01])?"]),
    ("cddl", "distribution", ["common development and distribution(?: license)?(?: 1 [01])?"]),
    ("cecill", "cecill", ["cecill(?: [abc]| 2 [01])?"]),
    ("epl", "eclipse", ["eclipse public(?: license)?(?: version| v)?(?: [12] 0)?"]),
    ("eupl", "eupl", ["eupl(?: v?1 [12])?"]),
    ("eupl", "european", ["european union public(?: license| licence)?(?: v?1 [12])?"]),
    ("gfdl", "documentation", ["gnu free documentation(?: license)?(?: version)?(?: 1 [123])?"]),
    ("gpl-2", "gpl", ["gpl ?v?2(?: 0)?(?: or later| only)?"]),
    ("gpl-3", "gpl", ["gpl ?v?3(?: 0)?(?: or later| only)?"]),
    ("gpl-2", "general", ["gnu general public(?: license)?(?: version| v)? ?2(?: or later)?"]),
    ("gpl-3", "general", ["gnu general public(?: license)?(?: version| v)? ?3(?: or later)?"]),
    ("isc", "isc", ["isc"]),
    ("lgpl", "lgpl", ["lgpl(?: ?v?[23](?: [01])?)?(?: or later| only)?"]),
    ("lgpl", "lesser", ["gnu lesser general public(?: license)?(?: version| v)?(?: ?[23](?: [01])?)?"]),
    ("mit", "mit", ["mit", "mit x11"]),
    ("mit-0", "mit", ["mit 0", "mit no attribution"]),
    ("mpl-1.1", "mozilla", ["mozilla public(?: license)?(?: version| v)? ?1 1"]),
    ("mpl-2", "mozilla", ["mozilla public(?: license)?(?: version| v)? ?2(?: 0)?"]),
    ("mpl-2", "mpl", ["mpl ?v?2(?: 0)?"]),
    ("ms-pl", "microsoft", ["microsoft public"]),
    ("odbl", "database", ["open database(?: license)?(?: version| v)?(?: 1 0)?"]),
    ("ofl", "font", ["sil open font(?: license)?(?: version)?(?: 1 [01])?"]),
    ("postgresql", "postgresql", ["postgresql"]),
    ("psf", "python", ["python software foundation(?: license)?(?: version)?(?: 2)?"]),
    ("unlicense", "unlicense", ["(?:the )?unlicense"]),
    ("wtfpl", "wtfpl", ["wtfpl(?: version 2)?"]),
    ("zlib", "zlib", ["zlib(?: libpng)?"]),
]

#: phrasing around a name, confidence, words of which it holds one; the surest first
PHRASINGS = [
    (r"spdx licen[sc]e identifier {0}", 1.0, ("licen",)),
    (
        r"(?:released|licen[sc]ed|distributed|available|published) under "
        r"(?:the )?(?:terms of the )?{0}(?: licen[sc]e)?",
        0.95,
        ("under",),
    ),
    (
        r"(?:subject to|terms of|covered by|governed by) (?:the )?{0}(?: licen[sc]e)?",
        0.85,
        ("subject", "terms", "covered", "governed"),
    ),
    (r"licen[sc]e (?:is )?(?:the )?{0}", 0.8, ("licen",)),
    (r"(?:the )?{0} licen[sc]e", 0.7, ("licen",)),
]

_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_REDISTRIBUTION = (
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met"
)
#: What may stand between the sentences of a rule that has several.
_BETWEEN = "(?: .{0,2000}?)?"
_ADVERTISING = "all advertising materials mentioning features or use of this software"
_ENDORSE = "may be used to endorse or promote products derived from this software"

#: label, keyword, sentence of the license's text
TEXTS = [
    ("0bsd", "hereby", "permission to use copy modify and or distribute this software for any purpose "
     "with or without fee is hereby granted(?! provided)"),
    ("agpl-3", "remotely", "your modified version must prominently offer all users interacting with it "
     "remotely through a computer network"),
    ("apache-2", "hereby", "each contributor hereby grants to you a perpetual worldwide non exclusive no "
     "charge royalty free irrevocable copyright license to reproduce prepare derivative works of"),
    ("artistic-2", "permitted", "you are permitted to use the standard version and create and use "
     "modified versions for any purpose without restriction"),
    ("bsd-2-clause", "redistribution", _REDISTRIBUTION),
    ("bsd-3-clause", "redistribution", f"{_REDISTRIBUTION}(?!.{{0,2000}} {_ADVERTISING}){_BETWEEN} {_ENDORSE}"),
    ("bsd-4-clause", "redistribution", f"{_REDISTRIBUTION}{_BETWEEN} {_ADVERTISING}{_BETWEEN} {_ENDORSE}"),
    ("bsl-1", "hereby", "permission is hereby granted free of charge to any person or organization "
     "obtaining a copy of the software and accompanying documentation"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives "
     "abandons and surrenders all of affirmer s copyright"),
    ("gpl-2", "verbatim", "you may copy and distribute verbatim copies of the program s source code as "
     "you receive it"),
    ("gpl-3", "guarantee", "the gnu general public license is intended to guarantee your freedom to share "
     "and change all versions of a program"),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose "
     "with or without fee is hereby granted provided"),
    ("lgpl", "verbatim", "you may copy and distribute verbatim copies of the library s complete source "
     "code as you receive it"),
    ("mit", "hereby", _GRANT),
    ("mit-0", "hereby", f"{_GRANT}{_BETWEEN} to whom the software is furnished to do so the software is "
     "provided as is"),
    ("mpl-2", "licensable", "license under intellectual property rights other than patent or trademark "
     "licensable by such contributor"),
    ("ofl", "font", "neither the font software nor any of its individual components in original or "
     "modified versions may be sold by itself"),
    ("postgresql", "hereby", "for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "liable", "in no event will the authors be held liable for any damages arising from the use "
     "of this software"),
]


def signature_rules() -> list[Rule]:
    """All rules, those that count most first."""
    texts = [Rule(label, keyword, sentence, 0, 1.0, (keyword,)) for label, keyword, sentence in TEXTS]
    return texts + [
        Rule(label, keyword, phrasing.format(f"(?:{name})"), priority, confidence, cues)
        for priority, (phrasing, confidence, cues) in enumerate(PHRASINGS)
        for label, keyword, names in LICENSES
        for name in names
    ]
