"""Signature rules of license notices: label and pattern, from the most specific to the most general.

Patterns read words in lower case with single spaces between them, "licence" spelt "license".
A choice stands in a group, and every pattern has a word whose beginning is fixed.
"""

# Between a name and its version: "gpl 3", "gplv3", "gpl v3", "license version 3".
V = "(?: version)? ?(?:v ?)?"
# Before identifiers that are also common words or names.  "/" stands for a notice already found.  The
# repeated part never gives words back, as the regex engine would need stack for each of them.
TAG = "(?:spdx license identifier|license|licensed under|released under|distributed under|available under|published under)(?: /(?: or| and)| the)*+ "

# Wording of the licences and of their standard notices.
SENTENCES = [
    ("mit-0", "permission is hereby granted free of charge to any person obtaining a copy of this software .{1,500}furnished to do so the software is provided as is"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "to deal in the software without restriction"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-4-clause", "redistribution and use in source and binary forms .{1,900}all advertising materials mentioning .{1,900}may be used to endorse or promote products"),
    ("bsd-3-clause", "redistribution and use in source and binary forms .{1,900}may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "neither the names? of .{1,80} nor the names of (?:its|the) contributors may be used to endorse or promote products"),
    ("bsd-2-clause", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "governed by a bsd style license"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    ("boost", "distributed under the boost software license"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to"),
    ("cc0-1.0", "to the extent possible under law .{1,80} waived all copyright"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("apache", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("apache-1.1", "this product includes software developed by the apache software foundation"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("lgpl", "is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("epl-1.0", "made available under the terms of the eclipse public license v1 0"),
    ("cddl-1.0", "subject to the terms of the common development and distribution license"),
    ("ofl-1.1", "this font software is licensed under the sil open font license"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("json", "the software shall be used for good not evil"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "no part of this publication may be reproduced"),
    ("proprietary", "all rights reserved"),
    ("public-domain", "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", "no copyright is claimed"),
]

# Addresses of the licences.
LINKS = [
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-nd", "creativecommons org licenses by nd nc"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("public-domain", "creativecommons org licenses publicdomain"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org licenses license 1 1"),
    ("apache-1.0", "apache org licenses license 1 0"),
    ("apache-2.0", "opensource org licenses? apache 2 0"),
    ("agpl-3.0", "gnu org licenses agpl 3 0"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl-3.0", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-2.0", "gnu org licenses (?:old licenses )?lgpl 2 0"),
    ("lgpl", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)"),
    ("gpl-3.0", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-1.0", "gnu org licenses (?:old licenses )?gpl 1 0"),
    ("gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl-1.3", "gnu org licenses fdl 1 3"),
    ("gfdl", "gnu org (?:licenses|copyleft) fdl"),
    ("agpl-3.0", "opensource org licenses? agpl (?:3 0|v3)"),
    ("lgpl-3.0", "opensource org licenses? lgpl 3 0"),
    ("lgpl-2.1", "opensource org licenses? lgpl 2 1"),
    ("gpl-3.0", "opensource org licenses? gpl 3 0"),
    ("gpl-2.0", "opensource org licenses? gpl 2 0"),
    ("mit-0", "opensource org licenses? mit 0"),
    ("mit", "opensource org licenses? mit"),
    ("mit", "choosealicense com licenses mit"),
    ("mit", "mit license org"),
    ("isc", "opensource org licenses? isc"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("0bsd", "opensource org licenses? 0bsd"),
    ("bsd", "opensource org licenses? bsd"),
    ("mpl-2.0", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-1.1", "mozilla org (?:en us )?mpl (?:1 1|mpl 1 1)"),
    ("mpl", "mozilla org (?:en us )?mpl"),
    ("mpl-2.0", "opensource org licenses? mpl 2 0"),
    ("epl-2.0", "eclipse org (?:org )?(?:legal|documents) epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse org (?:org )?(?:legal|documents) epl (?:1 0|v10)"),
    ("eupl", "joinup ec europa eu .{0,80}eupl"),
    ("boost", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "wtfpl net"),
    ("zlib", "zlib net zlib license"),
    ("zlib", "opensource org licenses? zlib"),
    ("artistic-2.0", "opensource org licenses? artistic(?: license)? 2 0"),
    ("ofl-1.1", "scripts sil org ofl"),
    ("ofl-1.1", "openfontlicense org"),
    ("odbl-1.0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons org licenses pddl"),
    ("php-3.01", "php net license 3 01"),
    ("sspl-1.0", "mongodb com licensing server side public license"),
    ("busl-1.1", "mariadb com bsl11"),
    ("ogl-3.0", "nationalarchives gov uk doc open government license version 3"),
]

# Full and short names.
NAMES = [
    ("cc-by-nc-nd", "attribution non ?commercial no ?deriv(?:ative|ativework|ative work)?s?"),
    ("cc-by-nc-sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons attribution non ?commercial"),
    ("cc-by-nc", "attribution non ?commercial \\d 0"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by-nd", "attribution no ?deriv(?:ative)?s? \\d 0"),
    ("cc-by-sa", "creative commons attribution share ?alike"),
    ("cc-by-sa", "attribution share ?alike \\d 0"),
    ("cc-by", "creative commons attribution"),
    ("cc-by", "attribution \\d 0 (?:international|unported|generic)"),
    ("cc0-1.0", "creative commons zero"),
    ("cc-by-nc-nd", "creative commons by nc nd"),
    ("cc-by-nc-sa", "creative commons by nc sa"),
    ("cc-by-nc", "creative commons by nc"),
    ("cc-by-nd", "creative commons by nd"),
    ("cc-by-sa", "creative commons by sa"),
    ("cc-by", "creative commons by"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by-nc-nd", "cc by nd nc"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nc-sa", "cc by sa nc"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "cc by(?= \\d| license| $)"),
    ("cc-by", f"{TAG}cc by"),
    ("cc-by-sa", "ccbysa"),
    ("cc0-1.0", "cc0"),
    ("cc0-1.0", "cc zero"),
    ("creative-commons", "creative commons license"),
    ("agpl-3.0", f"affero general public license{V}3"),
    ("agpl", "affero general public license"),
    ("agpl-3.0", f"agpl{V}3"),
    ("agpl", "agpl"),
    ("lgpl-3.0", f"lesser general public license{V}3"),
    ("lgpl-2.1", f"lesser general public license{V}2 1"),
    ("lgpl-2.0", f"library general public license{V}2"),
    ("lgpl", "lesser general public license"),
    ("lgpl", "library general public license"),
    ("lgpl-3.0", f"lgpl{V}3"),
    ("lgpl-2.1", f"lgpl{V}2 1"),
    ("lgpl-2.0", f"lgpl{V}2"),
    ("lgpl", "lgpl"),
    ("gpl-3.0", f"general public license{V}3"),
    ("gpl-2.0", f"general public license{V}2"),
    ("gpl-1.0", f"general public license{V}1"),
    ("gpl", "general public license"),
    ("gpl-3.0", f"gpl{V}3"),
    ("gpl-2.0", f"gpl{V}2"),
    ("gpl-1.0", f"gpl{V}1"),
    ("gpl", "gpl"),
    ("gfdl-1.3", f"free documentation license{V}1 3"),
    ("gfdl-1.2", f"free documentation license{V}1 2"),
    ("gfdl", "free documentation license"),
    ("gfdl-1.3", f"gfdl{V}1 3"),
    ("gfdl", "gfdl"),
    ("apache-2.0", f"apache (?:software )?license{V}2"),
    ("apache-1.1", f"apache (?:software )?license{V}1 1"),
    ("apache", "apache (?:software )?license"),
    ("apache-2.0", f"apache{V}2(?: 0)? license"),
    ("apache-2.0", f"apache{V}2 0(?! (?:\\d|unix|debian|ubuntu|centos|red hat|win))"),  # not the web server
    ("apache-2.0", "asl 2 0"),
    ("bsd-4-clause", "(?:4|four) clause bsd"),
    ("bsd-3-clause", "(?:3|three) clause bsd"),
    ("bsd-3-clause", "(?:new|modified|revised) bsd license"),
    ("bsd-2-clause", "(?:2|two) clause bsd"),
    ("bsd-2-clause", "(?:simplified|freebsd) bsd license"),
    ("0bsd", "(?:0|zero) clause bsd"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("0bsd", "0bsd"),
    ("bsd", "bsd (?:style )?licenses?"),
    ("bsd", f"{TAG}bsd"),
    ("mit-0", "mit no attribution"),
    ("mit-0", f"{TAG}mit 0"),
    ("mit", "mit license"),
    ("mit", "expat license"),
    ("mit", "x11 license"),
    ("mit", f"{TAG}mit"),
    ("mit", "mit (?:or|and) (?:the )?/"),
    ("mit", "mit / licensed?"),  # "MIT/GPL license"; without the last word it may be German
    ("isc", "isc license"),
    ("isc", f"{TAG}isc"),
    ("mpl-2.0", f"mozilla public license{V}2"),
    ("mpl-1.1", f"mozilla public license{V}1 1"),
    ("mpl", "mozilla public license"),
    ("mpl-2.0", f"mpl{V}2 0"),
    ("mpl-1.1", f"mpl{V}1 1"),
    ("epl-2.0", f"eclipse public license{V}2"),
    ("epl-1.0", f"eclipse public license{V}1"),
    ("epl", "eclipse public license"),
    ("epl-2.0", f"{TAG}epl{V}2"),
    ("epl-1.0", f"{TAG}epl{V}1"),
    ("eupl-1.2", f"european union public license{V}1 2"),
    ("eupl", "european union public license"),
    ("eupl-1.2", f"eupl{V}1 2"),
    ("eupl", "eupl"),
    ("cddl-1.0", "common development and distribution license"),
    ("cddl-1.0", "cddl"),
    ("cpl-1.0", "common public license"),
    ("cpl-1.0", f"{TAG}cpl 1 0"),
    ("artistic-2.0", f"artistic license{V}2"),
    ("artistic", "artistic license"),
    ("artistic-2.0", f"{TAG}artistic 2 0"),
    ("boost", "boost software license"),
    ("boost", f"{TAG}bsl 1 0"),
    ("busl-1.1", "business source license"),
    ("busl-1.1", "busl 1 1"),
    ("sspl-1.0", "server side public license"),
    ("sspl-1.0", "sspl"),
    ("elastic-2.0", f"elastic license{V}2"),
    ("zlib", "zlib (?:libpng )?license"),
    ("zlib", f"{TAG}zlib"),
    ("unlicense", "the unlicense"),
    ("unlicense", f"{TAG}unlicense"),
    ("wtfpl", "wtfpl"),
    ("psf-2.0", "python software foundation license"),
    ("psf-2.0", "psf license"),
    ("psf-2.0", f"{TAG}psf 2 0"),
    ("psf-2.0", f"{TAG}python 2 0"),
    ("php-3.01", "php license"),
    ("php-3.01", f"{TAG}php 3 01"),
    ("postgresql", "postgresql license"),
    ("ruby", "ruby license"),
    ("beerware", "beerware"),
    ("ms-pl", "microsoft public license"),
    ("ms-pl", "ms pl"),
    ("ofl-1.1", "open font license"),
    ("ofl-1.1", "ofl 1 1"),
    ("odbl-1.0", "open database license"),
    ("odbl-1.0", "odbl"),
    ("odc-by-1.0", "open data commons attribution license"),
    ("odc-by-1.0", "odc by"),
    ("pddl-1.0", "public domain dedication and license"),
    ("ogl-3.0", "open government license v3"),
    ("ogl", "open government license"),
    ("public-domain", "public domain mark"),
]

# A claim without a licence.
CLAIMS = [
    ("copyright", "copyright (?:(?:c|©) )?(?:19|20)\\d\\d"),
    ("copyright", "© (?:19|20)\\d\\d"),
]
