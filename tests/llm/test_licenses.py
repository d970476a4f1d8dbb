"""Every license rule on a notice as texts have it."""

import re

from leadflow.llm.licenses import rules, scan_licenses

# Expected labels, and the notices that have them, one in each line. Names and years in them are made up.
NOTICES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files
        to deal in the Software without restriction, including without limitation the rights to use
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        https://opensource.org/licenses/MIT
        https://opensource.org/license/mit/
        see https://choosealicense.com/licenses/mit/
        see http://www.mit-license.org
        under the MIT License
        Released under the Expat licence.
        X11 License
        License: MIT
        SPDX-License-Identifier: MIT
        Released under MIT.""",
    "mit-0": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, and sell copies of the Software, and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED "AS IS"
        https://opensource.org/license/mit-0
        MIT No Attribution
        SPDX-License-Identifier: MIT-0""",
    "0bsd": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED
        https://opensource.org/license/0bsd
        Zero-Clause BSD
        SPDX-License-Identifier: 0BSD""",
    "isc": """
        Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that
        https://opensource.org/licenses/ISC
        Published under the ISC License.
        "license": "ISC",""",
    "bsd-4-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that: 3. All advertising materials mentioning features or use of this software must display this. 4. Neither the name of the company nor the names of its contributors may be used to endorse or promote products
        All advertising materials mentioning features or use of this software must display the following acknowledgement
        Four-clause BSD
        BSD-4-Clause""",
    "bsd-3-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that: 3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote products
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
        https://opensource.org/licenses/BSD-3-Clause
        the 3-clause BSD license
        New BSD License
        SPDX-License-Identifier: BSD-3-Clause""",
    "bsd-2-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        https://opensource.org/licenses/BSD-2-Clause
        two-clause BSD
        Simplified BSD License
        BSD-2-Clause""",
    "bsd": """
        Use of this source code is governed by a BSD-style license that can be found in the file.
        http://opensource.org/licenses/bsd-license.php
        under a BSD licence
        License: BSD""",
    "zlib": """
        1. The origin of this software must not be misrepresented; you must not claim
        2. Altered source versions must be plainly marked as such
        http://www.zlib.net/zlib_license.html
        https://opensource.org/licenses/Zlib
        zlib/libpng license
        SPDX-License-Identifier: Zlib""",
    "boost": """
        Distributed under the Boost Software License, Version 1.0.
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        http://www.boost.org/LICENSE_1_0.txt
        Boost Software License
        SPDX-License-Identifier: BSL-1.0""",
    "unlicense": """
        This is free and unencumbered software released into the public domain.
        For more information, please refer to <https://unlicense.org>
        The Unlicense
        License: Unlicense""",
    "wtfpl": """
        0. You just DO WHAT THE FUCK YOU WANT TO.
        http://www.wtfpl.net/
        Released under the WTFPL""",
    "cc0-1.0": """
        To the extent possible under law, Ann Example has waived all copyright and related rights
        https://creativecommons.org/publicdomain/zero/1.0/
        Creative Commons Zero
        Released under CC0
        CC-Zero""",
    "apache-2.0": """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0
        http://www.apache.org/licenses/LICENSE-2.0
        https://opensource.org/licenses/Apache-2.0
        Licensed under the Apache License, Version 2.0.
        under the Apache 2.0 license
        SPDX-License-Identifier: Apache-2.0
        ASL 2.0""",
    "apache-1.1": """
        This product includes software developed by the Apache Software Foundation (http://www.apache.org/).
        https://www.apache.org/licenses/LICENSE-1.1
        Apache Software License, Version 1.1""",
    "apache-1.0": "https://www.apache.org/licenses/LICENSE-1.0",
    "apache": """
        Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
        Apache Software License""",
    "agpl-3.0": """
        https://www.gnu.org/licenses/agpl-3.0.html
        https://opensource.org/licenses/AGPL-3.0
        Affero General Public License v3
        AGPLv3""",
    "agpl": """
        modify it under the terms of the GNU Affero General Public License as published by
        https://www.gnu.org/licenses/agpl.html
        Affero General Public Licence
        the AGPL""",
    "lgpl-3.0": """
        https://www.gnu.org/licenses/lgpl-3.0.html
        https://opensource.org/licenses/LGPL-3.0
        GNU Lesser General Public License, version 3
        LGPL-3.0-or-later""",
    "lgpl-2.1": """
        https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html
        https://opensource.org/licenses/LGPL-2.1
        GNU Lesser General Public License v2.1
        LGPLv2.1+""",
    "lgpl-2.0": """
        https://www.gnu.org/licenses/old-licenses/lgpl-2.0.html
        GNU Library General Public License, version 2
        LGPL v2""",
    "lgpl": """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
        https://www.gnu.org/copyleft/lesser.html
        GNU Lesser General Public License
        GNU Library General Public License
        under the LGPL""",
    "gpl-3.0": """
        https://www.gnu.org/licenses/gpl-3.0.en.html
        https://opensource.org/licenses/GPL-3.0
        This work is licensed under the GNU General Public License, version 3.
        GPLv3""",
    "gpl-2.0": """
        https://www.gnu.org/licenses/old-licenses/gpl-2.0.html
        https://opensource.org/licenses/GPL-2.0
        GNU General Public License version 2
        SPDX-License-Identifier: GPL-2.0-only""",
    "gpl-1.0": """
        https://www.gnu.org/licenses/old-licenses/gpl-1.0.html
        GNU General Public License, version 1
        GPL-1.0""",
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published
        https://www.gnu.org/copyleft/gpl.html
        GNU General Public Licence
        released under the GNU GPL""",
    "gfdl-1.3": """
        https://www.gnu.org/licenses/fdl-1.3.html
        GNU Free Documentation License, Version 1.3
        GFDL-1.3""",
    "gfdl-1.2": "GNU Free Documentation License, Version 1.2",
    "gfdl": """
        Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License
        https://www.gnu.org/copyleft/fdl.html
        Text is available under the Free Documentation License
        GFDL""",
    "mpl-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        https://www.mozilla.org/en-US/MPL/2.0/
        https://opensource.org/licenses/MPL-2.0
        Mozilla Public License 2.0
        MPL-2.0""",
    "mpl-1.1": """
        The contents of this file are subject to the Mozilla Public License Version 1.1
        http://www.mozilla.org/MPL/MPL-1.1.html
        Mozilla Public License 1.1
        MPL 1.1""",
    "mpl": """
        http://www.mozilla.org/MPL/
        Mozilla Public License""",
    "epl-2.0": """
        are made available under the terms of the Eclipse Public License 2.0
        https://www.eclipse.org/legal/epl-2.0/
        Eclipse Public License v2
        SPDX-License-Identifier: EPL-2.0""",
    "epl-1.0": """
        are made available under the terms of the Eclipse Public License v1.0
        http://www.eclipse.org/legal/epl-v10.html
        Eclipse Public License 1.0
        License: EPL-1.0""",
    "epl": "Eclipse Public License",
    "eupl-1.2": """
        European Union Public Licence v. 1.2
        EUPL-1.2""",
    "eupl": """
        https://joinup.ec.europa.eu/collection/eupl
        European Union Public Licence
        under the EUPL""",
    "cddl-1.0": """
        subject to the terms of the Common Development and Distribution License
        Common Development and Distribution License
        CDDL-1.0""",
    "cpl-1.0": """
        Common Public License
        SPDX-License-Identifier: CPL-1.0""",
    "artistic-2.0": """
        https://opensource.org/licenses/Artistic-2.0
        Artistic License 2.0
        License: Artistic-2.0""",
    "artistic": "the Artistic License",
    "busl-1.1": """
        https://mariadb.com/bsl11/
        Business Source License
        BUSL-1.1""",
    "sspl-1.0": """
        https://www.mongodb.com/licensing/server-side-public-license
        Server Side Public License
        SSPL""",
    "elastic-2.0": "Elastic License 2.0",
    "psf-2.0": """
        Python Software Foundation License
        PSF license
        License: PSF-2.0
        SPDX-License-Identifier: Python-2.0""",
    "php-3.01": """
        http://www.php.net/license/3_01.txt
        the PHP License
        SPDX-License-Identifier: PHP-3.01""",
    "postgresql": """
        Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted
        PostgreSQL License""",
    "ruby": "Ruby License",
    "beerware": """
        If we meet some day, and you think this stuff is worth it, you can buy me a beer in return.
        Beerware""",
    "json": "The Software shall be used for Good, not Evil.",
    "ms-pl": """
        Microsoft Public License
        MS-PL""",
    "ofl-1.1": """
        This Font Software is licensed under the SIL Open Font License, Version 1.1.
        http://scripts.sil.org/OFL
        https://openfontlicense.org
        SIL Open Font License
        OFL-1.1""",
    "odbl-1.0": """
        http://opendatacommons.org/licenses/odbl/1-0/
        Open Database License
        ODbL""",
    "odc-by-1.0": """
        https://opendatacommons.org/licenses/by/1-0/
        Open Data Commons Attribution License
        ODC-By""",
    "pddl-1.0": """
        https://opendatacommons.org/licenses/pddl/1-0/
        Public Domain Dedication and License""",
    "ogl-3.0": """
        http://www.nationalarchives.gov.uk/doc/open-government-licence/version/3/
        Open Government Licence v3.0""",
    "ogl": "Contains information under the Open Government Licence",
    "cc-by-nc-nd": """
        https://creativecommons.org/licenses/by-nc-nd/4.0/
        http://creativecommons.org/licenses/by-nd-nc/1.0/
        Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International
        Creative Commons BY-NC-ND 4.0
        CC BY-NC-ND 4.0
        CC-BY-ND-NC""",
    "cc-by-nc-sa": """
        https://creativecommons.org/licenses/by-nc-sa/4.0/
        Attribution-NonCommercial-ShareAlike 4.0 International
        Creative Commons BY-NC-SA 4.0
        CC BY-NC-SA 3.0
        CC-BY-SA-NC""",
    "cc-by-nc": """
        https://creativecommons.org/licenses/by-nc/4.0/
        Creative Commons Attribution-NonCommercial
        Attribution-NonCommercial 4.0 International
        Creative Commons BY-NC
        Licensed under CC BY-NC 4.0.""",
    "cc-by-nd": """
        https://creativecommons.org/licenses/by-nd/4.0/
        Creative Commons Attribution-NoDerivs
        Attribution-NoDerivatives 4.0 International
        Creative Commons BY-ND
        CC BY-ND 4.0""",
    "cc-by-sa": """
        creativecommons.org/licenses/by-sa/4.0
        Creative Commons Attribution-ShareAlike 4.0
        Attribution-ShareAlike 3.0 Unported
        Creative Commons BY-SA
        CC BY-SA 4.0
        CCBYSA""",
    "cc-by": """
        https://creativecommons.org/licenses/by/4.0/
        Creative Commons Attribution 4.0
        Attribution 4.0 International
        Creative Commons BY 4.0
        CC BY 4.0
        Licensed under CC BY; see below""",
    "creative-commons": "under a Creative Commons license",
    "proprietary": """
        Proprietary and confidential
        Confidential and proprietary
        Unauthorized copying of this file, via any medium, is strictly prohibited
        No part of this publication may be reproduced
        All rights reserved.
        All rights\\nreserved""",
    "public-domain": """
        https://creativecommons.org/publicdomain/mark/1.0/
        http://creativecommons.org/licenses/publicdomain/
        This work is in the public domain.
        placed in the public-domain
        No copyright is claimed
        Public Domain Mark""",
    "copyright": """
        Copyright (c) 2020 Ann Example
        © 2021 Ann Example""",
    "apache-2.0,mit": """
        SPDX-License-Identifier: Apache-2.0 OR MIT
        MIT or Apache-2.0""",
    "gpl,mit": "dual MIT/GPL license",
    "bsd,mit": "licensed under the MIT and the BSD licenses",
}
CASES = [(labels, line.strip().replace("\\n", "\n")) for labels, lines in NOTICES.items() for line in lines.strip().split("\n")]


def test_every_rule_finds_a_notice():
    used = set()
    for _, notice in CASES:
        text = " " + re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ", notice.lower()).strip().replace("licence", "license") + " "
        for rule in rules():
            left = re.sub(f" (?:{rule[2]})(?= )", " /", text)
            if left != text:
                assert f" {rule[1]}" in text
                used.add(rule)
            text = left
    assert [rule for rule in rules() if rule not in used] == []


def test_notices_get_their_labels(spark):
    docs = spark.createDataFrame([(i, notice) for i, (_, notice) in enumerate(CASES)], "doc_id int, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    # The labels of plain phrases always stay.
    wrong = [(notice, found[i].labels) for i, (labels, notice) in enumerate(CASES) if set(found[i].labels.split(",")) - set(found[i].base_labels.split(",")) - set(labels.split(",")) or not set(labels.split(",")) <= set(found[i].labels.split(","))]
    assert wrong == []
    scores = {notice: found[i].score for i, (_, notice) in enumerate(CASES)}
    assert [scores[x] for x in ("SPDX-License-Identifier: MIT", "Licensed under CC BY-NC 4.0.", "creativecommons.org/licenses/by-sa/4.0", "CC BY 4.0")] == [1.0, 0.9, 0.8, 0.6]


def test_other_uses_of_the_names_are_no_notices(spark):
    texts = ["Server: Apache/2.0.52 (Unix)", "Apache/2.0 (Debian)", "Please cc by email all of the team", "Software mit GPL", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == ["", "", "", "gpl", "", ""]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_many_repeated_words_are_read(spark):
    text = "licensed under " + "the " * 200_000 + "mit end, under the terms of " + "the terms of " * 70_000 + "gpl"
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert found.labels == "gpl,mit" and found.n_words == 2 + 200_000 + 6 + 210_000 + 1
