"""Signatures of licences, as regular expressions over lower-case words joined by single spaces.

Punctuation is gone from the text they search: "GPL-3.0" reads ``gpl 3 0``.
"""

# What introduces a licence's name when a text is put under it.
GRANTS = (r"(?:dual |re)?(?:licensed|released|available|distributed|published|provided|covered|governed|redistributed|shared) "
          r"(?:(?:to you|to the public|for use|free of charge) )?(?:under|by|with)(?: (?:a|an|the))?(?: (?:terms|conditions|provisions) of(?: the)?)?")

# (label, keywords, short name or identifier, full name). Every match holds one of the keywords as a whole word.
SIGNATURES = [
    ("0bsd", "0bsd bsd", r"0bsd", r"(?:0bsd|(?:bsd )?zero clause bsd)(?: licen[sc]e)?"),
    ("afl-3.0", "afl academic", r"afl 3 0", r"academic free licen[sc]e(?: (?:version |v ?)?3(?: 0)?)?"),
    ("agpl-3.0", "agpl agplv3 affero", r"agpl ?v? ?3(?: 0)?(?: only| or later)?|agplv3", r"(?:gnu )?affero (?:gnu )?(?:gpl|general public licen[sc]e)(?: (?:version |v ?)?3(?: 0)?)?"),
    ("apache-1.1", "apache", r"apache 1 1", r"apache (?:software )?licen[sc]e (?:version |v ?)?1 1"),
    ("apache-2.0", "apache asl", r"apache(?: v? ?2(?: 0)?)?|asl 2 0", r"apache (?:software )?licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("apache", "apache", r"apache", r"apache (?:software )?licen[sc]e"),
    ("apsl-2.0", "apsl apple", r"apsl 2 0", r"apple public source licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("artistic-1.0", "artistic", r"artistic 1 0(?: perl)?", r"artistic licen[sc]e (?:version |v ?)?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic 2 0", r"artistic licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("artistic", "artistic", r"artistic", r"(?:perl )?artistic licen[sc]e"),
    ("beerware", "beerware beer", r"beerware", r"beer ?ware licen[sc]e"),
    ("bsd-2-clause", "bsd freebsd", r"bsd 2 clause", r"(?:simplified|freebsd|(?:2|two) clause) (?:bsd )?licen[sc]e|bsd (?:2|two) clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause", r"(?:new|revised|modified|(?:3|three) clause) bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause", r"(?:original|old|(?:4|four) clause) bsd(?: licen[sc]e)?|bsd (?:4|four) clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd", r"bsd(?: style)? licen[sc]e"),
    ("bsl-1.0", "bsl boost", r"bsl 1 0", r"boost software licen[sc]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("busl-1.1", "busl business", r"busl 1 1", r"business source licen[sc]e(?: (?:version |v ?)?1 1)?"),
    ("cc0-1.0", "cc0 commons", r"cc0(?: 1 0)?", r"cc0(?: 1 0)?(?: universal)?|creative commons zero(?: (?:v ?)?1 0)?(?: universal)?"),
    ("cc-by-2.0", "cc commons creativecommons", r"cc by 2 [05]", r"(?:cc by|creative commons attribution|creativecommons org licenses by)(?: licen[sc]e)? 2 [05]"),
    ("cc-by-3.0", "cc commons creativecommons", r"cc by 3 0", r"(?:cc by|creative commons attribution|creativecommons org licenses by)(?: licen[sc]e)? 3 0(?: unported)?"),
    ("cc-by-4.0", "cc commons creativecommons", r"cc by 4 0", r"(?:cc by|creative commons attribution|creativecommons org licenses by)(?: licen[sc]e)? 4 0(?: international)?"),
    ("cc-by", "cc commons creativecommons", r"cc by", r"cc by|creative commons attribution(?: licen[sc]e)?|creativecommons org licenses by"),
    ("cc-by-nc-2.0", "cc commons creativecommons", r"cc by nc 2 [05]", r"(?:cc by nc|creative commons attribution non ?commercial|creativecommons org licenses by nc) 2 [05]"),
    ("cc-by-nc-3.0", "cc commons creativecommons", r"cc by nc 3 0", r"(?:cc by nc|creative commons attribution non ?commercial|creativecommons org licenses by nc) 3 0"),
    ("cc-by-nc-4.0", "cc commons creativecommons", r"cc by nc 4 0", r"(?:cc by nc|creative commons attribution non ?commercial|creativecommons org licenses by nc) 4 0(?: international)?"),
    ("cc-by-nc", "cc commons creativecommons", r"cc by nc", r"cc by nc|creative commons attribution non ?commercial|creativecommons org licenses by nc"),
    ("cc-by-nc-nd-3.0", "cc commons creativecommons", r"cc by nc nd 3 0", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s|creativecommons org licenses by nc nd) 3 0"),
    ("cc-by-nc-nd-4.0", "cc commons creativecommons", r"cc by nc nd 4 0", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s|creativecommons org licenses by nc nd) 4 0"),
    ("cc-by-nc-nd", "cc commons creativecommons", r"cc by nc nd", r"cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s|creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa-3.0", "cc commons creativecommons", r"cc by nc sa 3 0", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike|creativecommons org licenses by nc sa) 3 0"),
    ("cc-by-nc-sa-4.0", "cc commons creativecommons", r"cc by nc sa 4 0", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike|creativecommons org licenses by nc sa) 4 0"),
    ("cc-by-nc-sa", "cc commons creativecommons", r"cc by nc sa", r"cc by nc sa|creative commons attribution non ?commercial share ?alike|creativecommons org licenses by nc sa"),
    ("cc-by-nd-4.0", "cc commons creativecommons", r"cc by nd 4 0", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s|creativecommons org licenses by nd) 4 0"),
    ("cc-by-nd", "cc commons creativecommons", r"cc by nd", r"cc by nd|creative commons attribution no ?deriv(?:ative)?s|creativecommons org licenses by nd"),
    ("cc-by-sa-3.0", "cc commons creativecommons", r"cc by sa 3 0", r"(?:cc by sa|creative commons attribution share ?alike|creativecommons org licenses by sa) 3 0"),
    ("cc-by-sa-4.0", "cc commons creativecommons", r"cc by sa 4 0", r"(?:cc by sa|creative commons attribution share ?alike|creativecommons org licenses by sa) 4 0"),
    ("cc-by-sa", "cc commons creativecommons", r"cc by sa", r"cc by sa|creative commons attribution share ?alike|creativecommons org licenses by sa"),
    ("creative-commons", "commons", r"creative commons", r"creative commons licen[sc]e"),
    ("cddl-1.0", "cddl common", r"cddl(?: 1 0)?", r"common development and distribution licen[sc]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("cddl-1.1", "cddl common", r"cddl 1 1", r"common development and distribution licen[sc]e (?:version |v ?)?1 1"),
    ("cecill-2.1", "cecill", r"cecill(?: 2 1)?", r"cecill (?:free software )?licen[sc]e(?: agreement)?"),
    ("cpl-1.0", "cpl common", r"cpl 1 0", r"common public licen[sc]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("ecl-2.0", "ecl educational", r"ecl 2 0", r"educational community licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("elastic-2.0", "elastic", r"elastic 2 0", r"elastic licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("epl-1.0", "epl eclipse", r"epl(?: v? ?1(?: 0)?)?", r"eclipse public licen[sc]e (?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "epl eclipse", r"epl v? ?2(?: 0)?", r"eclipse public licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", r"eclipse public licen[sc]e"),
    ("eupl-1.2", "eupl european", r"eupl(?: v? ?1 2)?", r"european union public licen[sc]e(?: (?:version |v ?)?1 2)?"),
    ("gfdl-1.2", "gfdl documentation", r"gfdl 1 2", r"(?:gnu )?free documentation licen[sc]e (?:version |v ?)?1 2"),
    ("gfdl-1.3", "gfdl documentation", r"gfdl 1 3", r"(?:gnu )?free documentation licen[sc]e (?:version |v ?)?1 3"),
    ("gfdl", "gfdl documentation", r"gfdl", r"gfdl|(?:gnu )?free documentation licen[sc]e"),
    ("gpl-1.0", "gpl general", r"gpl v? ?1(?: 0)?(?: only| or later)?", r"(?:gnu )?(?:gpl|general public licen[sc]e) (?:gpl )?(?:version |v ?)?1(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2 general", r"(?:gnu )?gpl v? ?2(?: 0)?(?: only| or later)?|gplv?2", r"gplv?2|(?:gnu )?(?:gpl|general public licen[sc]e) (?:gpl )?(?:version |v ?)?2(?: 0)?(?: only| or (?:at your option )?(?:any )?later(?: version)?)?"),
    ("gpl-3.0", "gpl gplv3 gpl3 general", r"(?:gnu )?gpl v? ?3(?: 0)?(?: only| or later)?|gplv?3", r"gplv?3|(?:gnu )?(?:gpl|general public licen[sc]e) (?:gpl )?(?:version |v ?)?3(?: 0)?(?: only| or (?:at your option )?(?:any )?later(?: version)?)?"),
    ("gpl", "gpl general", r"(?:gnu )?gpl", r"gnu gpl|(?:gnu )?general public licen[sc]e"),
    ("isc", "isc", r"isc", r"isc licen[sc]e"),
    ("json", "json", r"json licen[sc]e", r"json licen[sc]e"),
    ("lgpl-2.0", "lgpl library", r"lgpl v? ?2(?: 0)?(?: only| or later)?", r"(?:gnu )?library general public licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl lesser", r"lgpl v? ?2 1(?: only| or later)?", r"(?:gnu )?(?:lgpl|lesser general public licen[sc]e) (?:version |v ?)?2 1"),
    ("lgpl-3.0", "lgpl lgplv3 lesser", r"lgpl v? ?3(?: 0)?(?: only| or later)?|lgplv3", r"lgplv3|(?:gnu )?(?:lgpl|lesser general public licen[sc]e) (?:version |v ?)?3(?: 0)?"),
    ("lgpl", "lgpl lesser", r"(?:gnu )?lgpl", r"gnu lgpl|(?:gnu )?lesser (?:gpl|general public licen[sc]e)"),
    ("libpng", "libpng", r"libpng(?: 2 0)?", r"libpng licen[sc]e"),
    ("lppl-1.3c", "lppl latex", r"lppl(?: 1 3c?)?", r"latex project public licen[sc]e(?: (?:version |v ?)?1 3c?)?"),
    ("mit", "mit expat", r"mit|expat", r"(?:mit|expat|mit x11|x11 mit)(?: style)? licen[sc]e"),
    ("mit-0", "mit", r"mit 0", r"mit (?:0|no attribution) licen[sc]e|mit no attribution"),
    ("mpl-1.1", "mpl mozilla", r"mpl 1 1", r"mozilla public licen[sc]e (?:version |v ?)?1 1"),
    ("mpl-2.0", "mpl mozilla", r"mpl(?: v? ?2(?: 0)?)?", r"mozilla public licen[sc]e (?:version |v ?)?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", r"mozilla public licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "ncsa illinois", r"ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("odbl-1.0", "odbl database", r"odbl(?: 1 0)?", r"open (?:data commons open )?database licen[sc]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("odc-by-1.0", "odc commons", r"odc by(?: 1 0)?", r"open data commons attribution licen[sc]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("ofl-1.1", "ofl font", r"ofl(?: 1 1)?", r"(?:sil )?open font licen[sc]e(?: (?:version |v ?)?1 1)?"),
    ("ogl-3.0", "ogl government", r"ogl(?: uk)? 3 0", r"open government licen[sc]e(?: (?:version |v ?)?3(?: 0)?)?"),
    ("openssl", "openssl", r"openssl", r"openssl licen[sc]e"),
    ("osl-3.0", "osl open", r"osl 3 0", r"open software licen[sc]e(?: (?:version |v ?)?3(?: 0)?)?"),
    ("php-3.01", "php", r"php 3 01", r"php licen[sc]e(?: (?:version |v ?)?3 01)?"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "psf python", r"(?:psf|python) 2 0", r"(?:psf|python(?: software foundation)?) licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("ruby", "ruby", r"ruby licen[sc]e", r"ruby licen[sc]e"),
    ("sspl-1.0", "sspl server", r"sspl(?: 1 0)?", r"server side public licen[sc]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("unlicense", "unlicense unlicence", r"unlicense", r"the unlicen[sc]e"),
    ("upl-1.0", "upl universal", r"upl 1 0", r"universal permissive licen[sc]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("vim", "vim", r"vim licen[sc]e", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c(?: 20150513)?", r"w3c (?:software )?(?:notice and )?licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zpl-2.1", "zpl zope", r"zpl 2 1", r"zope public licen[sc]e(?: (?:version |v ?)?2 1)?"),
]

# (label, keywords, sentence): wording from the licences' own texts and from common notices.
NOTICES = [
    ("agpl-3.0", "affero", r"under the terms of the gnu affero general public license as published by the free software foundation"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("apache-2.0", "apache", r"(?:http |https )?(?:www )?apache org licenses license 2 0"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsl-1.0", "boost", r"boost org license 1 0 txt"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("gpl", "general", r"under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser", r"under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "opensource", r"opensource org licenses mit"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "domain", r"(?:released|dedicated|placed|donated) (?:in ?)?to the public domain|is in the public domain"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "arising", r"in no event will the authors be held liable for any damages arising from the use of this software"),
]
