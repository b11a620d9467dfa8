"""Signatures of software and content licenses.

One rule per line: label, keyword, pattern. Patterns are regular expressions
over a text's lower-case words joined by single spaces; `~` before a pattern
marks a mere mention, which counts less than a name or a grant. A rule is tried
only on texts that contain its keyword, so every match of the pattern must
contain it. Earlier rules take precedence. A text under several licenses at once
has their labels joined by `+`.
"""

RULES = r"""
agpl-3 | affero | gnu affero general public license (as published by the free software foundation )?(either )?v(ersion)? ?3( or( at your option)? any later version)?
agpl-3 | affero | gnu affero general public license v3
agpl-3 | agpl | (gnu )?agpl( version)? ?v?3( 0)?( only| or later)?
agpl-1 | affero | affero general public license version 1
agpl-3 | affero | ~gnu affero general public license
lgpl-2.1 | lesser | gnu lesser general public license (as published by the free software foundation )?(either )?v(ersion)? ?2 1( of the license)?( or( at your option)? any later version)?
lgpl-3 | lesser | gnu lesser general public license (as published by the free software foundation )?(either )?v(ersion)? ?3( of the license)?( or( at your option)? any later version)?
lgpl-2 | library general | gnu library general public license (as published by the free software foundation )?(either )?v(ersion)? ?2( of the license)?( or( at your option)? any later version)?
lgpl-2.1 | lgpl | (gnu )?lgpl( version)? ?v?2 1( only| or later)?
lgpl-3 | lgpl | (gnu )?lgpl( version)? ?v?3( 0)?( only| or later)?
lgpl-2 | lgpl | (gnu )?lgpl( version)? ?v?2( 0)?( only| or later)?
lgpl | lesser | ~gnu lesser general public license
lgpl | lgpl | ~(licensed|released|distributed) under (the )?(gnu )?lgpl
gpl-2-classpath | classpath | gnu general public license v(ersion)? ?2( 0)?( only)? with (the )?classpath exception
gpl-2-classpath | classpath | (gnu )?gpl( version)? ?v?2( 0)?( only)? with (the )?classpath exception
gpl-3 | general public | gnu general public license (as published by the free software foundation )?(either )?v(ersion)? ?3( of the license)?( or( at your option)? any later version)?
gpl-2 | general public | gnu general public license (as published by the free software foundation )?(either )?v(ersion)? ?2( of the license)?( or( at your option)? any later version)?
gpl-1 | general public | gnu general public license (as published by the free software foundation )?(either )?v(ersion)? ?1( of the license)?( or( at your option)? any later version)?
gpl-3 | gpl | (gnu )?gpl( version)? ?v?3( 0)?( only| or later)?
gpl-2 | gpl | (gnu )?gpl( version)? ?v?2( 0)?( only| or later)?
gpl | general public | ~gnu general public license
gpl | gpl | ~(licensed|released|distributed) under (the )?(gnu )?gpl
gfdl-1.3 | free documentation | gnu free documentation license v(ersion)? ?1 3
gfdl-1.2 | free documentation | gnu free documentation license v(ersion)? ?1 2
gfdl-1.1 | free documentation | gnu free documentation license v(ersion)? ?1 1
gfdl | free documentation | ~gnu free documentation license
mit+apache-2 | apache | mit( license)? (and|or) (the )?apache( license)?( version)? ?v?2( 0)?( license)?
mit+apache-2 | apache | apache( license)?( version)? ?v?2( 0)?( license)? (and|or) (the )?mit( license)?
apache-2 | apache | licensed under (the )?apache( license)?( version)? ?v?2 0( the license)?
apache-2 | apache | apache license version 2( 0)?( january 2004)?
apache-2 | apache | apache (software )?license v?2( 0)?
apache-2 | apache | apache 2( 0)? license
apache-2 | apache | www apache org licenses license 2 0
apache-1.1 | apache | apache (software )?license v(ersion)? ?1 1
apache-1.0 | apache | apache (software )?license v(ersion)? ?1 0
apache | apache | ~(licensed|released|distributed) under (the )?apache( software)? license
mit-0 | attribution | mit no attribution( license)?
mit-0 | mit 0 | spdx license identifier mit 0
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | mit | spdx license identifier mit
mit | mit license | (licensed|released|distributed|available|published) under (the )?(terms of the )?mit license
mit | mit license | the mit license( mit)?
mit | expat | expat license
mit | opensource org | opensource org licenses mit( license)?
mit | mit license | ~mit license
x11 | x11 | (the )?x11 license
bsd-0 | bsd | (0 clause bsd|bsd 0 clause|zero clause bsd)( license)?
bsd-2 | bsd | (2 clause|simplified|freebsd) bsd( license)?
bsd-2 | bsd | bsd 2 clause( license)?
bsd-3 | bsd | (3 clause|new|modified|revised) bsd( license)?
bsd-3 | bsd | bsd 3 clause( license)?
bsd-4 | bsd | (4 clause|original) bsd( license)?
bsd-4 | bsd | bsd 4 clause( license)?
bsd-3 | endorse | neither the name of .{1,120}? nor the names of its contributors may be used to endorse or promote products
bsd-2 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | bsd | ~(licensed|released|distributed) under (the |a )?bsd( style)? license
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc | (the )?isc license
isc | isc | spdx license identifier isc
mpl-2 | mozilla | mozilla public license v(ersion)? ?2( 0)?
mpl-1.1 | mozilla | mozilla public license v(ersion)? ?1 1
mpl-1.0 | mozilla | mozilla public license v(ersion)? ?1 0
mpl-2 | mozilla org | mozilla org mpl 2 0
mpl-2 | mpl | mpl ?v?2( 0)?
mpl-1.1 | mpl | mpl ?v?1 1
mpl | mozilla | ~mozilla public license
epl-2 | eclipse | eclipse public license v(ersion)? ?2( 0)?
epl-1 | eclipse | eclipse public license v(ersion)? ?1( 0)?
epl-2 | epl | epl ?v?2 0
epl-1 | epl | epl ?v?1 0
epl | eclipse | ~eclipse public license
edl-1 | eclipse | eclipse distribution license v(ersion)? ?1( 0)?
cddl-1.1 | common development | common development and distribution license (cddl )?v(ersion)? ?1 1
cddl-1.0 | common development | common development and distribution license (cddl )?v(ersion)? ?1 0
cddl-1.1 | cddl | cddl ?v?1 1
cddl-1.0 | cddl | cddl ?v?1 0
cddl | common development | ~common development and distribution license
cpl-1 | common public | common public license v(ersion)? ?1( 0)?
cpal-1 | common public attribution | common public attribution license v(ersion)? ?1( 0)?
ipl-1 | ibm public | ibm public license v(ersion)? ?1( 0)?
eupl-1.2 | european union | european union public licen[cs]e v(ersion)? ?1 2
eupl-1.1 | european union | european union public licen[cs]e v(ersion)? ?1 1
eupl-1.2 | eupl | eupl ?v?1 2
eupl-1.1 | eupl | eupl ?v?1 1
eupl | european union | ~european union public licen[cs]e
cecill-2.1 | cecill | cecill (free software license agreement )?v(ersion)? ?2 1
cecill-2 | cecill | cecill (free software license agreement )?v(ersion)? ?2( 0)?
cecill-b | cecill | cecill b( license)?
cecill-c | cecill | cecill c( license)?
artistic-2 | artistic | artistic license v?(ersion )?2( 0)?
artistic-1 | artistic | artistic license v?(ersion )?1( 0)?
artistic | artistic | ~(the )?artistic license
perl | perl | same terms as perl itself
boost-1 | boost | boost software license( v(ersion)? ?1( 0)?)?
boost-1 | boost org | boost org license 1 0
zlib | zlib | zlib( libpng)? license
zlib | provided as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | libpng | (the )?libpng license
unlicense | unlicense | (the )?unlicense( org)?
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl( v(ersion)? ?2)?
wtfpl | want to public | do what the fuck you want to public license
beerware | beer | (the )?beer ?ware license
cc0-1 | cc0 | (creative commons )?cc0( v?1 0)?( universal)?
cc0-1 | publicdomain | creativecommons org publicdomain zero 1 0
cc-by-nc-nd | deriv | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?
cc-by-nc-sa | sharealike | creative commons attribution non ?commercial sharealike
cc-by-nc-sa | share alike | creative commons attribution non ?commercial share alike
cc-by-nc | commercial | creative commons attribution non ?commercial
cc-by-nd | deriv | creative commons attribution no ?deriv(ative)?s?( works)?
cc-by-sa | sharealike | creative commons attribution sharealike
cc-by-sa | share alike | creative commons attribution share alike
cc-by | creative commons | creative commons attribution( license)?( v?[1-4] 0)?( international| unported| generic)?
cc-by-nc-nd | by nc nd | (cc|licenses) by nc nd( [1-4] 0)?
cc-by-nc-sa | by nc sa | (cc|licenses) by nc sa( [1-4] 0)?
cc-by-nc | by nc | (cc|licenses) by nc( [1-4] 0)?
cc-by-nd | by nd | (cc|licenses) by nd( [1-4] 0)?
cc-by-sa | by sa | (cc|licenses) by sa( [1-4] 0)?
cc-by | cc by | cc by [1-4] 0
cc-by | licenses by | creativecommons org licenses by [1-4] 0
creative-commons | creative commons | ~creative commons licen[cs]e
public-domain | public domain | (dedicated|released|placed|donated) (in)?to the public domain
public-domain | public domain | (is|are) in the public domain
public-domain | public domain mark | (creative commons )?public domain mark( 1 0)?
pddl-1 | open data commons | open data commons public domain dedication and licen[cs]e
odc-by-1 | open data commons | open data commons attribution license
odbl-1 | open database | (open data commons )?open database license( v?1 0)?
odbl-1 | odbl | odbl( v?1 0)?
cdla-permissive | community data | community data license agreement permissive
cdla-sharing | community data | community data license agreement sharing
ogl-uk-3 | open government | open government licen[cs]e v(ersion)? ?3( 0)?
ogl-uk-2 | open government | open government licen[cs]e v(ersion)? ?2( 0)?
ogl-uk-1 | open government | open government licen[cs]e v(ersion)? ?1( 0)?
ogl | open government | ~open government licen[cs]e
etalab-2 | licence ouverte | (etalab )?licence ouverte( open licence)?( etalab)?( version)? 2( 0)?
etalab | licence ouverte | ~licence ouverte
dl-de-by-2 | datenlizenz | datenlizenz deutschland namensnennung (version )?2 0
dl-de-zero-2 | datenlizenz | datenlizenz deutschland zero (version )?2 0
ofl-1.1 | sil open | sil open font license( v(ersion)? ?1 1)?
ofl-1.1 | ofl | ofl ?v?1 1
ubuntu-font-1 | ubuntu font | ubuntu font licen[cs]e( v(ersion)? ?1 0)?
bitstream-vera | bitstream | bitstream vera (fonts )?(license|copyright)
psf-2 | python software | python software foundation license( v(ersion)? ?2)?
python-2 | python license | python license( v(ersion)?)? 2 0
php-3.01 | php license | php license v(ersion)? ?3 01
php-3 | php license | php license v(ersion)? ?3 0
php | php license | ~(the )?php license
ruby | ruby license | (the )?ruby license
ruby | same terms as ruby | same terms as ruby( itself)?
postgresql | postgresql | (the )?postgresql licen[cs]e
openssl | openssl | openssl license
openssl | openssl toolkit | developed by the openssl project for use in the openssl toolkit
ssleay | eric young | cryptographic software written by eric young
curl | curl license | (the )?curl license
ncsa | ncsa | (university of illinois )?ncsa open source license
w3c | w3c | w3c software( and document)?( notice and)? license
vim | vim license | (the )?vim license
tcl | tcl | tcl tk license
json | good not evil | the software shall be used for good not evil
json | json license | (the )?json license
imagemagick | imagemagick | imagemagick license
ijg | jpeg group | this software is based in part on the work of the independent jpeg group
freetype | freetype | (the )?freetype (project )?license
icu | icu license | icu license( icu 1 8 1 and later)?
unicode | unicode | unicode (inc )?license agreement data files and software
unicode-3 | unicode license | unicode license v3
afl-3 | academic free | academic free license v(ersion)? ?3( 0)?
afl-2.1 | academic free | academic free license v(ersion)? ?2 1
afl-2 | academic free | academic free license v(ersion)? ?2( 0)?
afl | academic free | ~academic free license
osl-3 | open software | open software license v(ersion)? ?3( 0)?
osl-2.1 | open software | open software license v(ersion)? ?2 1
osl-2 | open software | open software license v(ersion)? ?2( 0)?
ms-pl | microsoft public | microsoft public license( ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal license( ms rl)?
apsl-2 | apple public | apple public source license v?(ersion )?2( 0)?
apsl-1 | apple public | apple public source license v?(ersion )?1( [0-2])?
nasa-1.3 | nasa open | nasa open source agreement( version)? 1 3
intel | intel open | intel open source license
nokia | nokia | nokia open source license
sun-public-1 | sun public | sun public license v(ersion)? ?1( 0)?
sissl | sun industry | sun industry standards source license( v(ersion)? ?1 1)?
qpl-1 | q public | q public license( v(ersion)?)?( 1 0)?
lppl-1.3c | latex project | latex project public license v(ersion)? ?1 3c?
lppl | latex project | ~latex project public license
zpl-2.1 | zope | zope public license (zpl )?v?(ersion )?2 1
zpl-2 | zope | zope public license (zpl )?v?(ersion )?2 0
upl-1 | universal permissive | universal permissive license( v?(ersion )?1 0)?
mulan-psl-2 | mulan | mulan (permissive software license|psl) v?2
mulan-psl-1 | mulan | mulan (permissive software license|psl) v?1
blueoak-1 | blue oak | blue oak model license( 1 0 0)?
hippocratic | hippocratic | hippocratic license( v?(ersion )?[1-3] [0-9])?
sspl-1 | server side | server side public license( v(ersion)?)?( 1)?
busl-1.1 | business source | business source license( 1 1)?
elastic-2 | elastic | elastic license (v|version )?2( 0)?
commons-clause | commons clause | commons clause (license )?condition( v?1 0)?
polyform-nc | polyform | polyform non ?commercial license( 1 0 0)?
polyform-small | polyform | polyform small business license( 1 0 0)?
confluent | confluent | confluent community license( agreement)?( version 1 0)?
rail | responsible ai | (open )?responsible ai license
openrail-m | openrail | (bigscience |creativeml )?(open )?openrail m( license)?
openrail-m | creativeml | creativeml open rail m( license)?
bigscience-rail-1 | bigscience | bigscience rail license v?1 0
all-rights-reserved | rights reserved | all rights reserved
proprietary | proprietary | proprietary and confidential
proprietary | prior written | (may not|must not) be (copied|reproduced|distributed|redistributed) .{0,80}?without (the )?prior written (permission|consent)
"""
