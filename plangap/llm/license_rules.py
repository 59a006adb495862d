"""License signature rules, in priority order.

Each line holds a label and a regular expression matched against normalised text: lower-cased words
joined by single spaces, so "Apache-2.0" becomes "apache 2 0". Two shorthands are expanded: `~`
matches a space and up to eight words, and `<v>` the separator between a name and a version number.

Each expression must start with a distinctive literal, which is used as its prefilter keyword.
"""

# Statements that a license does not apply. They emit no label and suppress the matches they contain.
DISCLAIMERS = r"""
- not (licen[sc]ed|released|available) under (\w+ ){1,6}?licen[sc]e(<v>\d( \d)?)?
- no longer (licen[sc]ed|available) under (\w+ ){1,6}?licen[sc]e(<v>\d( \d)?)?
- not (yet )?in the public domain
- incompatible with the (gnu )?[al]?gpl(<v>\d( \d)?)?
- compatible with the (gnu )?[al]?gpl(<v>\d( \d)?)?
- gpl (in)?compatible
"""

# SPDX identifiers and license URLs.
IDENTIFIERS = r"""
mit spdx license identifier mit
mit-0 spdx license identifier mit 0
apache-1.1 spdx license identifier apache 1 1
apache-2.0 spdx license identifier apache 2 0
gpl-2.0 spdx license identifier gpl 2 0( only| or later)?
gpl-3.0 spdx license identifier gpl 3 0( only| or later)?
lgpl-2.0 spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1 spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0 spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0 spdx license identifier agpl 3 0( only| or later)?
bsd-2-clause spdx license identifier bsd 2 clause
bsd-3-clause spdx license identifier bsd 3 clause
bsd-4-clause spdx license identifier bsd 4 clause
0bsd spdx license identifier 0bsd
isc spdx license identifier isc
mpl-2.0 spdx license identifier mpl 2 0
epl-1.0 spdx license identifier epl 1 0
epl-2.0 spdx license identifier epl 2 0
bsl-1.0 spdx license identifier bsl 1 0
busl-1.1 spdx license identifier busl 1 1
zlib spdx license identifier zlib
unlicense spdx license identifier unlicense
cc0 spdx license identifier cc0 1 0
mit opensource org licenses? mit( license)?
isc opensource org licenses? isc
bsd-2-clause opensource org licenses? bsd 2 clause
bsd-3-clause opensource org licenses? bsd 3 clause
apache-2.0 apache org licenses license 2 0
gpl-2.0 gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 gnu org licenses gpl 3 0
lgpl-2.1 gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 gnu org licenses lgpl 3 0
agpl-3.0 gnu org licenses agpl( 3 0)?
gfdl gnu org (licenses|copyleft) fdl
mpl-2.0 mozilla org (en us )?mpl 2 0
epl-1.0 eclipse org legal epl v10
epl-2.0 eclipse org legal epl (v20|2 0)
bsl-1.0 boost org license 1 0 txt
unlicense unlicense org
ofl-1.1 scripts sil org ofl
cc-by creativecommons org licenses by \d \d
cc-by-sa creativecommons org licenses by sa \d \d
cc-by-nd creativecommons org licenses by nd \d \d
cc-by-nc creativecommons org licenses by nc \d \d
cc-by-nc-sa creativecommons org licenses by nc sa \d \d
cc-by-nc-nd creativecommons org licenses by nc nd \d \d
cc0 creativecommons org publicdomain zero
public-domain creativecommons org publicdomain mark
odbl opendatacommons org licenses odbl
odc-by opendatacommons org licenses by
pddl opendatacommons org licenses pddl
ogl nationalarchives gov uk doc open government licence
"""

# Excerpts from license texts and their standard headers.
LICENSE_TEXTS = r"""
mit permission is hereby granted free of charge to any person obtaining a copy of this software
mit copyright notice and this permission notice~shall be included in all copies or substantial
isc permission to use copy modify and (or )?distribute this software for any purpose with or without
hpnd permission to use copy modify and distribute this software and its documentation for any
x11 except as contained in this notice the name~shall not be used in advertising
bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining
ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font
unicode permission is hereby granted free of charge to any person obtaining a copy of~data files
ncsa deal with the software without restriction
bsd redistribution and use in source and binary forms with or without modification
bsd-3-clause neither the names? of~nor the names of (its|their) contributors may be used
bsd-4-clause advertising materials mentioning features or use of this software must display
openssl developed by the openssl project for use in the openssl toolkit
apache-2.0 licensed to the apache software foundation asf under one or more contributor
apache-2.0 apache license version 2 0 january 2004
gpl-2.0 gnu general public license as published by the free software foundation~version 2
gpl-3.0 gnu general public license as published by the free software foundation~version 3
lgpl-2.0 gnu library general public license as published by~foundation~version 2
lgpl-2.1 gnu lesser general public license as published by~foundation~version 2 1
lgpl-3.0 gnu lesser general public license as published by~foundation~version 3
agpl-3.0 gnu affero general public license as published by~foundation~version 3
gpl-3.0 gnu general public license is a free copyleft license for software
gfdl permission is granted to copy distribute and or modify this document
classpath-exception linking this library statically or dynamically with other modules is making
mpl-2.0 source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 contents of this file are subject to the mozilla public license version 1 1
cddl contents of this file are subject to the terms of the common development
zlib altered source versions must be plainly marked as such
zlib origin of this software must not be misrepresented
unlicense free and unencumbered software released into the public domain
cc0 waived all copyright and related or neighbou?ring rights
artistic under the same terms as perl itself
beerware you can buy me a beer in return
json software shall be used for good not evil
fsfap copying and distribution of this file with or without modification are permitted in any
public-domain author disclaims copyright to this source code
public-domain hereby (dedicate|release|place)[ds]?~(in|into|to) the public domain
commons-clause does not grant to you the right to sell the software
elastic-2.0 may not provide the software to third parties as a hosted or managed service
proprietary unauthori[sz]ed (copying|reproduction|distribution)~is (strictly )?prohibited
proprietary no part of this (publication|book|work|document|website) may be (reproduced|copied)
proprietary may not be (published|reproduced|copied)~without~(permission|consent)
proprietary software is licensed not sold
"""

# License names with a version or variant.
VERSIONS = r"""
mit-0 mit no attribution( licen[sc]e)?
apache-1.0 apache( software)?( licen[sc]e)?<v>1 0
apache-1.1 apache( software)?( licen[sc]e)?<v>1 1
apache-2.0 apache( software)? licen[sc]e<v>2( 0)?
apache-2.0 apache<v>2( 0)? licen[sc]ed?
apache-2.0 under (the )?apache<v>2( 0)?
agpl-3.0 gnu affero general public licen[sc]e<v>3( 0)?
agpl-3.0 affero (general public licen[sc]e|gpl)<v>3( 0)?
agpl-3.0 agpl<v>3( 0)?
lgpl-2.0 gnu library general public licen[sc]e<v>2( 0)?
lgpl-2.1 gnu lesser general public licen[sc]e<v>2 1
lgpl-3.0 gnu lesser general public licen[sc]e<v>3( 0)?
lgpl-2.1 lesser (general public licen[sc]e|gpl)<v>2 1
lgpl-3.0 lesser (general public licen[sc]e|gpl)<v>3( 0)?
lgpl-2.0 lgpl<v>2(?! 1 )( 0)?
lgpl-2.1 lgpl<v>2 1
lgpl-3.0 lgpl<v>3( 0)?
gpl-1.0 general public licen[sc]e( gpl)?<v>1( 0)?
gpl-2.0 general public licen[sc]e( gpl)?<v>2( 0)?
gpl-3.0 general public licen[sc]e( gpl)?<v>3( 0)?
gpl-2.0 gnu gpl<v>2( 0)?
gpl-3.0 gnu gpl<v>3( 0)?
gpl-2.0 gpl<v>2( 0)?
gpl-3.0 gpl<v>3( 0)?
gpl-2.0 version 2 of the (gnu )?general public licen[sc]e
gpl-3.0 version 3 of the (gnu )?general public licen[sc]e
gfdl-1.2 free documentation licen[sc]e<v>1 2
gfdl-1.3 free documentation licen[sc]e<v>1 3
0bsd bsd zero clause( licen[sc]e)?
0bsd zero clause bsd( licen[sc]e)?
bsd-2-clause bsd (2|two) clause( simplified)?( licen[sc]e)?
bsd-2-clause 2 clause bsd( licen[sc]e)?
bsd-2-clause simplified bsd licen[sc]e
bsd-2-clause freebsd licen[sc]e
bsd-3-clause bsd (3|three) clause( new or revised)?( licen[sc]e)?
bsd-3-clause 3 clause bsd( licen[sc]e)?
bsd-3-clause new bsd licen[sc]e
bsd-3-clause modified bsd licen[sc]e
bsd-3-clause revised bsd licen[sc]e
bsd-4-clause bsd (4|four) clause( licen[sc]e)?
bsd-4-clause original bsd licen[sc]e
mpl-1.1 mozilla public licen[sc]e<v>1 1
mpl-2.0 mozilla public licen[sc]e<v>2( 0)?
mpl-1.1 mpl<v>1 1
mpl-2.0 mpl<v>2 0
epl-1.0 eclipse public licen[sc]e<v>1( 0)?
epl-2.0 eclipse public licen[sc]e<v>2( 0)?
eupl-1.1 eupl<v>1 1
eupl-1.2 eupl<v>1 2
eupl-1.2 european union public licen[sc]e<v>1 2
cddl-1.0 cddl<v>1 0
cddl-1.1 cddl<v>1 1
artistic-1.0 artistic licen[sc]e<v>1 0
artistic-2.0 artistic licen[sc]e<v>2 0
afl-3.0 academic free licen[sc]e<v>3( 0)?
osl-3.0 open software licen[sc]e<v>3( 0)?
ecl-2.0 educational community licen[sc]e<v>2( 0)?
lppl-1.3 latex project public licen[sc]e<v>1 3[a-c]?
cecill-b cecill b
cecill-c cecill c
elastic-2.0 elastic licen[sc]e<v>2( 0)?
cc-by-nc-sa cc by nc sa( \d \d)?
cc-by-nc-nd cc by nc nd( \d \d)?
cc-by-nc cc by nc( \d \d)?
cc-by-sa cc by sa( \d \d)?
cc-by-nd cc by nd( \d \d)?
cc-by cc by (\d \d|licen[sc]ed?)
cc-by-nc-sa creative commons attribution non ?commercial share ?alike
cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc creative commons attribution non ?commercial
cc-by-sa creative commons attribution share ?alike
cc-by-nd creative commons attribution no ?deriv(s|atives|ative works)
cc-by creative commons attribution
cc-by-nc creative commons (lizenz )?namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa creative commons (lizenz )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd creative commons (lizenz )?namensnennung keine ?bearbeitung(en)?
cc-by creative commons (lizenz )?namensnennung
cc-by-nc creative commons (atribución|reconocimiento) no ?comercial
cc-by-sa creative commons (atribución|reconocimiento) compartir ?igual
cc-by-nd creative commons (atribución|reconocimiento) sin ?(derivadas|obra ?derivada)
cc-by creative commons (atribución|reconocimiento)
cc-by-nc creative commons (attribution|paternité) pas d[ ’]utilisation commerciale
cc-by-sa creative commons (attribution|paternité) partage dans les mêmes conditions
cc-by-nd creative commons (attribution|paternité) pas de modification
cc0 creative commons (zero|cc0)
cc0 cc0 1 0( universal)?( public domain dedication)?
cdla-permissive community data license agreement permissive
cdla-sharing community data license agreement sharing
polyform-noncommercial polyform noncommercial licen[sc]e
"""

# License names without a version.
NAMES = r"""
mit mit (licence|licen[sc]ed|style licen[sc]e)
mit expat licen[sc]e
mit licence mit
mit licencia mit
mit unter der mit lizenz
apache apache (licence|licen[sc]ed|lizenz|software licen[sc]e)
apache licence apache
apache licencia apache
agpl affero (general public licen[sc]e|gpl)
agpl agpl
lgpl lesser (general public licen[sc]e|gpl)
lgpl library general public licen[sc]e
lgpl lgpl
gpl general public licence
gpl gnu (gpl|public licen[sc]e)
gpl gpl licen[sc]ed?
gpl licence publique générale gnu
gpl licencia pública general (de )?gnu
gfdl free documentation licen[sc]e
gfdl gfdl
bsd bsd (style )?licen[sc]ed?
isc isc licen[sc]e
x11 x11 licen[sc]e
zlib zlib (libpng )?licen[sc]e
mpl mozilla public licen[sc]e
npl netscape public licen[sc]e
epl eclipse public licen[sc]e
edl eclipse distribution licen[sc]e
cpl common public licen[sc]e
cpal common public attribution licen[sc]e
ipl ibm public licen[sc]e
cddl common development and distribution licen[sc]e
eupl european union public licen[sc]e
cecill cecill
artistic perl artistic licen[sc]e
afl academic free licen[sc]e
osl open software licen[sc]e
ecl educational community licen[sc]e
lppl latex project public licen[sc]e
bsl-1.0 boost software licen[sc]e
busl-1.1 business source licen[sc]e
sspl server side public licen[sc]e
ms-pl microsoft public licen[sc]e
ms-rl microsoft reciprocal licen[sc]e
apsl apple public source licen[sc]e
upl universal permissive licen[sc]e
ncsa ncsa open source licen[sc]e
nasa-1.3 nasa open source agreement
psf python software foundation licen[sc]e
php php licen[sc]e
ruby ruby licen[sc]e
postgresql postgresql licen[sc]e
openssl openssl licen[sc]e
oldap openldap public licen[sc]e
zpl zope public licen[sc]e
vim vim licen[sc]e
ftl freetype (project )?licen[sc]e
blueoak blue oak model licen[sc]e
mulan-psl mulan (psl|permissive software licen[sc]e)
cern-ohl cern open hardware licen[sc]e
ofl-1.1 open font licen[sc]e
unlicense unlicense
wtfpl wtfpl
beerware beer ?ware licen[sc]e
hippocratic hippocratic licen[sc]e
commons-clause commons clause
openrail openrail( m)?
openrail responsible ai licen[sc]e
odbl open database licen[sc]e
odbl odbl
odc-by open data commons attribution licen[sc]e
pddl public domain dedication and licen[sc]e
ogl open government licen[sc]e
etalab licence ouverte
dl-de datenlizenz deutschland
fal free art licen[sc]e
fal licence art libre
opl open publication licen[sc]e
cc creative commons
cc0 cc0
eula end user licen[sc]e agreement
"""

# Rights notices that do not name a license.
NOTICES = r"""
all-rights-reserved all rights reserved
all-rights-reserved alle rechte vorbehalten
all-rights-reserved tous droits réservés
all-rights-reserved todos los derechos reservados
all-rights-reserved todos os direitos reservados
all-rights-reserved tutti i diritti (sono )?riservati
all-rights-reserved alle rechten voorbehouden
some-rights-reserved some rights reserved
public-domain public domain
public-domain gemeinfrei
public-domain domaine public
public-domain dominio público
proprietary proprietary and confidential
proprietary confidential and proprietary
proprietary internal use only
non-commercial non ?commercial (use|purposes) only
non-commercial not for commercial use
non-commercial personal use only
non-commercial research (use|purposes) only
no-redistribution do not (copy or )?(re)?distribute
no-redistribution not for (re)?distribution
no-mining text and data mining~(prohibited|reserved)
no-mining may not be used (to train|for training)
"""

# Signature groups with their priority, which is also used as the detection confidence.
SIGNATURES = (
    (1.0, DISCLAIMERS),
    (1.0, IDENTIFIERS),
    (0.95, LICENSE_TEXTS),
    (0.9, VERSIONS),
    (0.7, NAMES),
    (0.5, NOTICES),
)

# Phrase-to-label mapping for the most common license names. They have the same priority as NAMES.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_PRIORITY = 0.7
