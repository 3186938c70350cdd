"""Signatures of licenses, as ordered rules over normalized text.

One rule per line: tier, keyword, label, pattern.  Texts are compared as
lower-case words with one space between them, so "Apache License, Version 2.0"
reads `apache license version 2 0`.  A rule is tried only on texts that hold its
keyword as a word.  `{v}` stands for a space and an optional "version" or "v".

Tiers: 1 for machine-readable identifiers, 2 for wording that only one license
has, 3 for names with a version or variant, 4 for plain names, 5 for general
remarks on rights.  Within a tier earlier rules come first.
"""

from __future__ import annotations

from typing import NamedTuple

VERSION = " (?:version |v )?v?"

RULES_TEXT = r"""
1 spdx apache-2.0 spdx license identifier apache 2 0
1 spdx mit spdx license identifier mit
1 spdx mit-0 spdx license identifier mit 0
1 spdx bsd-2-clause spdx license identifier bsd 2 clause
1 spdx bsd-3-clause spdx license identifier bsd 3 clause
1 spdx 0bsd spdx license identifier 0bsd
1 spdx gpl-2.0-only spdx license identifier gpl 2 0(?: only)?
1 spdx gpl-2.0-or-later spdx license identifier gpl 2 0 or later
1 spdx gpl-3.0-only spdx license identifier gpl 3 0(?: only)?
1 spdx gpl-3.0-or-later spdx license identifier gpl 3 0 or later
1 spdx lgpl-2.1-only spdx license identifier lgpl 2 1(?: only)?
1 spdx lgpl-2.1-or-later spdx license identifier lgpl 2 1 or later
1 spdx lgpl-3.0-only spdx license identifier lgpl 3 0(?: only)?
1 spdx lgpl-3.0-or-later spdx license identifier lgpl 3 0 or later
1 spdx agpl-3.0-only spdx license identifier agpl 3 0(?: only)?
1 spdx agpl-3.0-or-later spdx license identifier agpl 3 0 or later
1 spdx mpl-2.0 spdx license identifier mpl 2 0
1 spdx epl-2.0 spdx license identifier epl 2 0
1 spdx isc spdx license identifier isc
1 spdx zlib spdx license identifier zlib
1 spdx bsl-1.0 spdx license identifier bsl 1 0
1 spdx unlicense spdx license identifier unlicense
1 spdx cc0-1.0 spdx license identifier cc0 1 0
1 spdx cc-by-4.0 spdx license identifier cc by 4 0
1 spdx cc-by-sa-4.0 spdx license identifier cc by sa 4 0
1 spdx other-identifier spdx license identifier [a-z0-9]+
1 creativecommons cc-by-4.0 creativecommons org licenses by 4 0
1 creativecommons cc-by-3.0 creativecommons org licenses by 3 0
1 creativecommons cc-by-sa-4.0 creativecommons org licenses by sa 4 0
1 creativecommons cc-by-sa-3.0 creativecommons org licenses by sa 3 0
1 creativecommons cc-by-nc-4.0 creativecommons org licenses by nc 4 0
1 creativecommons cc-by-nc-3.0 creativecommons org licenses by nc 3 0
1 creativecommons cc-by-nd-4.0 creativecommons org licenses by nd 4 0
1 creativecommons cc-by-nc-sa-4.0 creativecommons org licenses by nc sa 4 0
1 creativecommons cc-by-nc-sa-3.0 creativecommons org licenses by nc sa 3 0
1 creativecommons cc-by-nc-nd-4.0 creativecommons org licenses by nc nd 4 0
1 creativecommons cc-by-nc-nd-3.0 creativecommons org licenses by nc nd 3 0
1 creativecommons cc0-1.0 creativecommons org publicdomain zero 1 0
1 creativecommons public-domain creativecommons org publicdomain mark 1 0
1 apache apache-2.0 (?:www )?apache org licenses license 2 0
1 opensource mit opensource org licenses mit(?: license)?
1 opensource bsd-2-clause opensource org licenses bsd 2 clause
1 opensource bsd-3-clause opensource org licenses bsd 3 clause
1 gnu gpl (?:www )?gnu org (?:licenses|copyleft) gpl
1 gnu lgpl (?:www )?gnu org (?:licenses|copyleft) lesser
1 gnu agpl (?:www )?gnu org licenses agpl
1 mozilla mpl-2.0 (?:www )?mozilla org mpl 2 0
1 unlicense unlicense unlicense org
2 permission mit permission is hereby granted free of charge to any person obtaining a copy
2 restriction mit without restriction including without limitation the rights to use copy modify merge publish
2 permission isc permission to use copy modify and or distribute this software for any purpose with or without fee
2 redistribution bsd redistribution and use in source and binary forms with or without modification are permitted
2 endorse bsd-3-clause neither the name of .{1,80}? may be used to endorse or promote products
2 advertising bsd-4-clause all advertising materials mentioning features or use of this software must display
2 apache apache-2.0 licensed under the apache license version 2 0 the license
2 compliance apache-2.0 you may not use this file except in compliance with the license
2 redistribute gpl you can redistribute it and or modify it under the terms of the gnu general public license
2 redistribute lgpl you can redistribute it and or modify it under the terms of the gnu lesser general public license
2 redistribute agpl you can redistribute it and or modify it under the terms of the gnu affero general public license
2 source mpl-2.0 this source code form is subject to the terms of the mozilla public license v 2 0
2 retain beerware as long as you retain this notice you can do whatever you want with this stuff
2 altered zlib altered source versions must be plainly marked as such
2 encumbered unlicense this is free and unencumbered software released into the public domain
2 boost bsl-1.0 boost software license version 1 0
2 fuck wtfpl you just do what the fuck you want to
2 eclipse epl-2.0 made available under the terms of the eclipse public license 2 0
2 eclipse epl-1.0 made available under the terms of the eclipse public license v 1 0
2 waived cc0-1.0 to the extent possible under law .{1,80}? has waived all copyright and related
2 database odbl-1.0 this .{1,60}? is made available under the open database license
3 gnu gpl-1.0 gnu general public license{v}1(?: 0)?
3 gnu gpl-2.0 gnu general public license{v}2(?: 0)?
3 gnu gpl-2.0-or-later gnu general public license{v}2(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
3 gnu gpl-3.0 gnu general public license{v}3(?: 0)?
3 gnu gpl-3.0-or-later gnu general public license{v}3(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
3 gnu lgpl-2.0 gnu library general public license{v}2(?: 0)?
3 gnu lgpl-2.1 gnu lesser general public license{v}2 1
3 gnu lgpl-2.1-or-later gnu lesser general public license{v}2 1 or (?:at your option )?(?:any )?later(?: version)?
3 gnu lgpl-3.0 gnu lesser general public license{v}3(?: 0)?
3 gnu lgpl-3.0-or-later gnu lesser general public license{v}3(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
3 gnu agpl-3.0 gnu affero general public license{v}3(?: 0)?
3 gnu agpl-3.0-or-later gnu affero general public license{v}3(?: 0)? or (?:at your option )?(?:any )?later(?: version)?
3 gnu gfdl-1.2 gnu free documentation license{v}1 2
3 gnu gfdl-1.3 gnu free documentation license{v}1 3
3 gpl gpl-2.0 gpl{v}2(?: 0)?
3 gpl gpl-3.0 gpl{v}3(?: 0)?
3 gplv2 gpl-2.0 gplv2
3 gplv3 gpl-3.0 gplv3
3 lgpl lgpl-2.1 lgpl{v}2 1
3 lgpl lgpl-3.0 lgpl{v}3(?: 0)?
3 lgplv2 lgpl-2.1 lgplv2 1
3 lgplv3 lgpl-3.0 lgplv3
3 agpl agpl-3.0 agpl{v}3(?: 0)?
3 agplv3 agpl-3.0 agplv3
3 apache apache-1.0 apache (?:software )?license{v}1 0
3 apache apache-1.1 apache (?:software )?license{v}1 1
3 apache apache-2.0 apache (?:software )?license{v}2(?: 0)?
3 apache apache-2.0 apache 2 0(?: license)?
3 apache apache-2.0-llvm apache license{v}2 0 with llvm exceptions?
3 mit mit-0 mit no attribution(?: license)?
3 mit mit-modern mit license modern variant
3 x11 x11 (?:mit )?x11 license
3 expat mit expat license
3 bsd bsd-1-clause (?:bsd 1|1|one) clause (?:bsd )?license
3 bsd bsd-2-clause bsd 2 clause
3 bsd bsd-2-clause (?:2|two) clause bsd(?: license)?
3 bsd bsd-2-clause simplified bsd license
3 bsd bsd-2-clause freebsd license
3 freebsd bsd-2-clause freebsd license
3 bsd bsd-3-clause bsd 3 clause
3 bsd bsd-3-clause (?:3|three) clause bsd(?: license)?
3 bsd bsd-3-clause (?:new|modified|revised) bsd license
3 bsd bsd-4-clause bsd 4 clause
3 bsd bsd-4-clause (?:4|four) clause bsd(?: license)?
3 bsd bsd-4-clause (?:original|old) bsd license
3 bsd 0bsd (?:zero clause bsd|bsd zero clause)(?: license)?
3 mozilla mpl-1.0 mozilla public license{v}1 0
3 mozilla mpl-1.1 mozilla public license{v}1 1
3 mozilla mpl-2.0 mozilla public license{v}2(?: 0)?
3 mpl mpl-1.1 mpl{v}1 1
3 mpl mpl-2.0 mpl{v}2(?: 0)?
3 eclipse epl-1.0 eclipse public license{v}1(?: 0)?
3 eclipse epl-2.0 eclipse public license{v}2(?: 0)?
3 eclipse edl-1.0 eclipse distribution license{v}1 0
3 epl epl-1.0 epl{v}1 0
3 epl epl-2.0 epl{v}2 0
3 union eupl-1.1 european union public licen[cs]e{v}1 1
3 union eupl-1.2 european union public licen[cs]e{v}1 2
3 eupl eupl-1.2 eupl{v}1 2
3 cddl cddl-1.0 cddl{v}1 0
3 cddl cddl-1.1 cddl{v}1 1
3 development cddl-1.0 common development and distribution license{v}1 0
3 development cddl-1.1 common development and distribution license{v}1 1
3 artistic artistic-1.0 artistic license{v}1 0
3 artistic artistic-2.0 artistic license{v}2 0
3 academic afl-3.0 academic free license{v}3 0
3 educational ecl-1.0 educational community license{v}1 0
3 educational ecl-2.0 educational community license{v}2 0
3 osl osl-3.0 osl{v}3 0
3 software osl-3.0 open software license{v}3 0
3 python psf-2.0 python software foundation license{v}2
3 php php-3.01 php license{v}3 01
3 zope zpl-2.1 zope public license{v}2 1
3 cecill cecill-2.1 cecill{v}2 1
3 cecill cecill-b cecill b
3 cecill cecill-c cecill c
3 sil ofl-1.1 sil open font license{v}1 1
3 ofl ofl-1.1 ofl{v}1 1
3 latex lppl-1.3c latex project public license{v}1 3c?
3 lppl lppl-1.3c lppl{v}1 3c?
3 server sspl-1.0 server side public license{v}1(?: 0)?
3 elastic elastic-2.0 elastic license{v}2(?: 0)?
3 business busl-1.1 business source license{v}1 1
3 boost bsl-1.0 boost software license{v}1(?: 0)?
3 microsoft ms-pl microsoft public license
3 microsoft ms-rl microsoft reciprocal license
3 cc cc-by-1.0 cc by{v}1 0
3 cc cc-by-2.0 cc by{v}2 0
3 cc cc-by-2.5 cc by{v}2 5
3 cc cc-by-3.0 cc by{v}3 0
3 cc cc-by-4.0 cc by{v}4 0
3 cc cc-by-sa-2.0 cc by sa{v}2 0
3 cc cc-by-sa-2.5 cc by sa{v}2 5
3 cc cc-by-sa-3.0 cc by sa{v}3 0
3 cc cc-by-sa-4.0 cc by sa{v}4 0
3 cc cc-by-nc-2.0 cc by nc{v}2 0
3 cc cc-by-nc-3.0 cc by nc{v}3 0
3 cc cc-by-nc-4.0 cc by nc{v}4 0
3 cc cc-by-nd-3.0 cc by nd{v}3 0
3 cc cc-by-nd-4.0 cc by nd{v}4 0
3 cc cc-by-nc-sa-2.0 cc by nc sa{v}2 0
3 cc cc-by-nc-sa-3.0 cc by nc sa{v}3 0
3 cc cc-by-nc-sa-4.0 cc by nc sa{v}4 0
3 cc cc-by-nc-nd-3.0 cc by nc nd{v}3 0
3 cc cc-by-nc-nd-4.0 cc by nc nd{v}4 0
3 cc0 cc0-1.0 cc0{v}1 0
3 commons cc-by-4.0 creative commons attribution{v}4 0(?: international)?(?: license)?
3 commons cc-by-3.0 creative commons attribution{v}3 0(?: unported)?(?: license)?
3 commons cc-by-sa-4.0 creative commons attribution share ?alike{v}4 0(?: international)?(?: license)?
3 commons cc-by-sa-3.0 creative commons attribution share ?alike{v}3 0(?: unported)?(?: license)?
3 commons cc-by-nc-4.0 creative commons attribution non ?commercial{v}4 0(?: international)?(?: license)?
3 commons cc-by-nc-3.0 creative commons attribution non ?commercial{v}3 0(?: unported)?(?: license)?
3 commons cc-by-nd-4.0 creative commons attribution no ?deriv(?:ative)?s{v}4 0(?: international)?(?: license)?
3 commons cc-by-nc-sa-4.0 creative commons attribution non ?commercial share ?alike{v}4 0(?: international)?(?: license)?
3 commons cc-by-nc-nd-4.0 creative commons attribution non ?commercial no ?deriv(?:ative)?s{v}4 0(?: international)?(?: license)?
3 commons cc0-1.0 creative commons zero(?:{v}1 0)?(?: universal)?
3 government ogl-2.0 open government licen[cs]e{v}2 0
3 government ogl-3.0 open government licen[cs]e{v}3 0
3 database odbl-1.0 open database license{v}1 0
3 odbl odbl-1.0 odbl{v}1 0
3 commons odc-by-1.0 open data commons attribution license(?:{v}1 0)?
3 commons pddl-1.0 open data commons public domain dedication(?: and license)?
3 data cdla-permissive-2.0 community data license agreement permissive{v}2 0
3 data cdla-sharing-1.0 community data license agreement sharing{v}1 0
3 openrail openrail-m (?:creativeml |bigscience )?openrail m(?: license)?
4 gnu gpl gnu general public licen[cs]e
4 gnu lgpl gnu (?:lesser|library) general public licen[cs]e
4 gnu agpl gnu affero general public licen[cs]e
4 gnu gfdl gnu free documentation licen[cs]e
4 gpl gpl gnu gpl
4 gpl gpl gpl(?: licensed?)
4 gpl gpl under (?:the )?gpl
4 lgpl lgpl (?:gnu |under (?:the )?)?lgpl
4 agpl agpl (?:gnu |under (?:the )?)?agpl
4 apache apache apache (?:software |public )?licen[cs]e
4 mit mit mit licen[cs]ed?
4 mit mit (?:under|under the) (?:terms of the )?mit(?: style)? licen[cs]e
4 bsd bsd (?:the )?bsd(?: style)? licen[cs]ed?
4 isc isc isc licen[cs]e
4 zlib zlib zlib(?: libpng)? licen[cs]e
4 mozilla mpl mozilla public licen[cs]e
4 eclipse epl eclipse public licen[cs]e
4 union eupl european union public licen[cs]e
4 development cddl common development and distribution licen[cs]e
4 artistic artistic (?:clarified )?artistic licen[cs]e
4 perl perl same terms as perl(?: itself)?
4 academic afl academic free licen[cs]e
4 educational ecl educational community licen[cs]e
4 python psf python(?: software foundation)? licen[cs]e
4 php php php licen[cs]e
4 ruby ruby ruby licen[cs]e
4 zope zpl zope public licen[cs]e
4 openssl openssl openssl licen[cs]e
4 postgresql postgresql postgresql licen[cs]e
4 ncsa ncsa (?:university of illinois )?ncsa(?: open source)? licen[cs]e
4 vim vim vim licen[cs]e
4 json json json licen[cs]e
4 cecill cecill cecill(?: free software)?(?: licen[cs]e)?
4 font ofl (?:sil )?open font licen[cs]e
4 latex lppl latex project public licen[cs]e
4 server sspl server side public licen[cs]e
4 elastic elastic elastic licen[cs]e
4 business busl business source licen[cs]e
4 boost bsl boost software licen[cs]e
4 clause commons-clause commons clause(?: license condition)?
4 wtfpl wtfpl wtfpl
4 beerware beerware beerware(?: license)?
4 unlicense unlicense (?:the )?unlicense
4 cc cc-by cc by
4 cc cc-by-sa cc by sa
4 cc cc-by-nc cc by nc
4 cc cc-by-nd cc by nd
4 cc cc-by-nc-sa cc by nc sa
4 cc cc-by-nc-nd cc by nc nd
4 cc0 cc0 cc0
4 commons cc-by creative commons attribution(?: license)?
4 commons cc-by-sa creative commons attribution share ?alike(?: license)?
4 commons cc-by-nc creative commons attribution non ?commercial(?: license)?
4 commons creative-commons creative commons(?: license)?
4 government ogl open government licen[cs]e
4 database odbl open database licen[cs]e
4 domain public-domain (?:in|into|to) the public domain
4 domain public-domain public domain dedication
4 llama llama-community llama(?: [0-9]+)* community license(?: agreement)?
4 gemma gemma-terms gemma terms of use
5 rights all-rights-reserved all rights reserved
5 copyright unnamed-license see (?:the )?(?:license|copying|copyright)(?: file)? for (?:copyright|licen[cs]e|more|details)
5 license unnamed-license see (?:the )?license(?: file| txt| md)? for (?:more )?(?:details|information|terms)
5 license unnamed-license (?:licensed|released|distributed|available) under (?:the terms of )?(?:the following|this|an open source) license
5 licence unnamed-license (?:licensed|released|distributed|available) under (?:the terms of )?(?:the following|this|an open source) licence
5 proprietary proprietary proprietary and confidential
5 proprietary proprietary proprietary license
5 unauthorized proprietary unauthorized (?:copying|reproduction|distribution) (?:of this file )?.{0,60}?(?:strictly )?prohibited
5 commercial non-commercial (?:for )?non commercial (?:use|purposes) only
5 permission permission-needed (?:without|except with) (?:the )?(?:prior |express )*written permission
"""


class Rule(NamedTuple):
    tier: int
    keyword: str
    label: str
    pattern: str


def parse_rules(text: str = RULES_TEXT) -> list[Rule]:
    """The rules in their order, with patterns that match whole words."""
    rules = []
    for line in text.strip().splitlines():
        tier, keyword, label, pattern = line.split(" ", 3)
        rules.append(Rule(int(tier), keyword, label, f"(?<![^ ])(?:{pattern.replace('{v}', VERSION)})(?![^ ])"))
    return rules
