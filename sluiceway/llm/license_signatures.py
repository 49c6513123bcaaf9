"""Signatures of software, data and content licenses, most specific first.

One line per signature: label, gate words, pattern.  A pattern is only tried on texts
that hold one of its gate words.  Patterns see a text as lower-case words with one
space between them, so "CC BY-NC 4.0" reads "cc by nc 4 0".  ``{v}`` stands for an
optional "version", ``{lic}`` for both spellings of license.

Where findings share words, the signature further up wins.
"""

SIGNATURES = r"""
agpl-3: affero agpl: gnu affero general public {lic}(?: as published by the free software foundation)?(?: either)? {v}3
agpl-3: agplv3 agpl3 agpl: agpl(?: version | v| |v|)3(?: 0)?(?: only| or later)?
agpl-1: affero agpl: (?:affero general public {lic}|agpl) {v}1
agpl: affero: (?:gnu )?affero (?:general public {lic}|gpl)
agpl: agpl: (?:gnu agpl|under the agpl)
lgpl-3: lesser: gnu lesser general public {lic}(?: as published by the free software foundation)?(?: either)? {v}3
lgpl-3: lgplv3 lgpl3 lgpl: lgpl(?: version | v| |v|)3(?: 0)?(?: only| or later)?
lgpl-2-1: lesser: gnu lesser general public {lic}(?: as published by the free software foundation)?(?: either)? {v}2 1
lgpl-2-1: lgplv2 lgpl2 lgpl: lgpl(?: version | v| |v|)2 1(?: only| or later)?
lgpl-2: library lgpl lgpl2 lgplv2: (?:gnu library general public {lic} {v}2|lgpl(?: version | v| |v|)2)
lgpl: lesser: gnu lesser (?:general public {lic}|gpl)
lgpl: library: gnu library (?:general public {lic}|gpl)
lgpl: lgpl: (?:gnu lgpl|under the lgpl)
gfdl-1-3: documentation gfdl: (?:gnu free documentation {lic}|gfdl) {v}1 3
gfdl-1-2: documentation gfdl: (?:gnu free documentation {lic}|gfdl) {v}1 2
gfdl-1-1: documentation gfdl: (?:gnu free documentation {lic}|gfdl) {v}1 1
gfdl: documentation: gnu free documentation {lic}
gfdl: gfdl fdl: (?:gnu fdl|under the gfdl)
gpl-2-classpath: classpath: (?:gnu general public {lic}|gpl) {v}2(?: only| 0)? with(?: the)? classpath exception
gpl-3: general: gnu general public {lic}(?: as published by the free software foundation)?(?: either)? {v}3(?: 0)?(?: only| or later)?
gpl-3: gplv3 gpl3 gpl: (?:gnu )?gpl(?: version | v| |v|)3(?: 0)?(?: only| or later)?
gpl-2: general: gnu general public {lic}(?: as published by the free software foundation)?(?: either)? {v}2(?: 0)?(?: only| or later)?
gpl-2: gplv2 gpl2 gpl: (?:gnu )?gpl(?: version | v| |v|)2(?: 0)?(?: only| or later)?
gpl-1: general: gnu general public {lic}(?: as published by the free software foundation)?(?: either)? {v}1(?: 0)?
gpl: general: gnu general public {lic}
gpl: gnu: gnu (?:gpl|public {lic})
gpl: gpl: (?:under|by) the(?: terms of the)? gpl
gpl: incorporating: this general public {lic} does not permit incorporating your program into proprietary programs
gpl: received: you should have received a copy of the gnu general public {lic}
apache-2: apache: apache(?: software)? {lic} {v}2(?: 0)?
apache-2: apache: apache {v}2(?: 0)? {lic}
apache-2: apache: apache org {lic}s {lic} 2 0
apache-2: perpetual: each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright {lic}
apache-2: asl: asl 2 0
apache-1-1: apache: apache(?: software)? {lic} {v}1 1
apache-1: apache: apache(?: software)? {lic} {v}1(?: 0)?
apache: apache: (?:under the|the) apache(?: software)? {lic}
mit-0: mit: mit (?:no attribution|0 {lic})
mit-modern: mit: mit {lic} modern variant
mit-advertising: advertising: mit {lic} with advertising
mit: mit: (?:under|by) (?:the |an )?mit {lic}
mit: mit: (?:the|an) mit {lic}
mit: mit: mit style {lic}
mit: expat: (?:the |under the )?expat {lic}
mit: opensource: opensource org {lic}s mit
mit: mit: spdx {lic} identifier mit
mit: mit: mit lizenz
mit: charge: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
x11: x11: (?:the |under the )?x11 {lic}
x11: consortium: except as contained in this notice the name of the x consortium
bsd-4-clause: bsd: bsd 4 clause
bsd-4-clause: bsd: (?:original|old|four clause|4 clause) bsd {lic}
bsd-4-clause: advertising: all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause-clear: clear: (?:bsd 3 clause clear|clear bsd) {lic}
bsd-3-clause: bsd: bsd 3 clause
bsd-3-clause: bsd: (?:new|modified|revised|three clause|3 clause) bsd {lic}
bsd-3-clause: endorse: neither the name of .{1,80}? (?:may|nor the names of its contributors may) be used to endorse or promote products derived from this software
bsd-2-clause-patent: bsd: bsd (?:2 clause (?:plus )?patent|plus patent)
bsd-2-clause: bsd: bsd 2 clause
bsd-2-clause: bsd freebsd: (?:(?:simplified|two clause|2 clause) bsd|freebsd) {lic}
bsd-1-clause: bsd: bsd 1 clause
0bsd: 0bsd zero: (?:0bsd|(?:bsd zero clause|zero clause bsd)(?: {lic})?)
bsd: bsd: (?:under|by) (?:the |a )?bsd(?: style)? {lic}
bsd: redistribution: redistribution and use in source and binary forms with or without modification are permitted
isc: isc: (?:the |under the )?isc {lic}
isc: fee: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mpl-2: mozilla mpl: (?:mozilla public {lic}|mpl) {v}2(?: 0)?
mpl-1-1: mozilla mpl: (?:mozilla public {lic}|mpl) {v}1 1
mpl-1: mozilla mpl: (?:mozilla public {lic}|mpl) {v}1(?: 0)?
mpl-2: mozilla: mozilla org mpl 2 0
mpl: mozilla: mozilla public {lic}
epl-2: eclipse epl: (?:eclipse public {lic}|epl) {v}2(?: 0)?
epl-1: eclipse epl: (?:eclipse public {lic}|epl) {v}1(?: 0)?
epl: eclipse: eclipse public {lic}
edl-1: eclipse: eclipse distribution {lic}
cddl-1-1: distribution cddl: (?:common development and distribution {lic}|cddl) {v}1 1
cddl-1: distribution cddl: (?:common development and distribution {lic}|cddl) {v}1(?: 0)?
cddl: distribution: common development and distribution {lic}
cpl-1: common cpl: (?:common public {lic}|under the cpl) {v}1(?: 0)?
cpl-1: common: common public {lic}
cpal-1: cpal attribution: (?:common public attribution {lic}|cpal 1 0)
ipl-1: ibm: ibm public {lic}
eupl-1-2: eupl union: (?:european union public licen[cs]e|eupl) {v}1 2
eupl-1-1: eupl union: (?:european union public licen[cs]e|eupl) {v}1 1
eupl: eupl union: (?:european union public licen[cs]e|under the eupl)
cecill-2-1: cecill: cecill(?: free software {lic} agreement)? {v}2 1
cecill-b: cecill: cecill b
cecill-c: cecill: cecill c
cecill: cecill: (?:licence |{lic} |under (?:the )?)cecill
osl-3: osl open: (?:open software {lic}|osl) {v}3(?: 0)?
osl: open: open software {lic}
afl-3: academic afl: (?:academic free {lic}|afl) {v}3(?: 0)?
afl: academic: academic free {lic}
ecl-2: educational: educational community {lic} {v}2(?: 0)?
ecl: educational: educational community {lic}
artistic-2: artistic: artistic {lic} {v}2(?: 0)?
artistic-1: artistic: artistic {lic} {v}1(?: 0)?
artistic: artistic: (?:the |under the )artistic {lic}
perl: perl: (?:under )?the same terms as perl(?: itself)?
psf-2: python: python software foundation {lic}(?: {v}2)?
python-2: python: python {lic} 2 0
ruby: ruby: (?:the ruby {lic}|under the same terms as ruby)
php-3: php: (?:the )?php {lic}(?: {v}3(?: 0?1)?)?
zpl-2-1: zope: zope public {lic} {v}2 1
zpl: zope: zope public {lic}
zlib-acknowledgement: zlib: zlib libpng {lic} with acknowledgement
libpng: libpng png: (?:png reference library|libpng) {lic}(?: {v}[12])?
zlib: zlib: (?:the |under the )?zlib(?: libpng)? {lic}
zlib: misrepresented: the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1: boost: boost software {lic}(?: {v}1(?: 0)?)?
bsl-1: boost: boost org {lic} 1 0
busl-1-1: business busl: (?:business source {lic}|busl) (?:{v}1 1)?
unlicense: unlicense: (?:the|under the|this) unlicense
unlicense: unlicense: unlicense org
unlicense: unencumbered: this is free and unencumbered software released into the public domain
wtfpl: wtfpl fuck: (?:wtfpl|do what the fuck you want to public {lic})
beerware: beer beerware: (?:beerware|beer ware) {lic}
beerware: beer: if we meet some day and you think this stuff is worth it you can buy me a beer
json: evil: the software shall be used for good not evil
ncsa: illinois ncsa: (?:university of illinois )?ncsa open source {lic}
upl-1: universal upl: (?:universal permissive {lic}|upl 1 0)
ms-pl: microsoft: microsoft public {lic}
ms-rl: microsoft: microsoft reciprocal {lic}
ms-lpl: microsoft: microsoft limited public {lic}
apsl-2: apple apsl: (?:apple public source {lic}|apsl)(?: {v}2(?: 0)?)?
nasa-1-3: nasa: nasa open source agreement(?: {v}1 3)?
intel: intel: intel open source {lic}
sissl: sun: sun industry standards source {lic}
spl: sun: sun public {lic}
qpl-1: qpl public: (?:q public {lic}|qpl 1 0)
rpl-1-5: reciprocal: reciprocal public {lic}(?: {v}1 [15])?
npl-1-1: netscape: netscape public {lic}
openssl: openssl: openssl {lic}
openssl: openssl: this product includes software developed by the openssl project
ssleay: eric: this product includes cryptographic software written by eric young
openldap-2-8: openldap: openldap public {lic}
postgresql: postgresql: (?:the |under the )?postgresql {lic}
sleepycat: sleepycat: sleepycat {lic}
vim: vim: (?:the |under the )?vim {lic}
w3c: w3c: w3c (?:software(?: notice)?(?: and)?(?: document)?|document) {lic}
icu: icu: icu {lic}
unicode: unicode: unicode (?:{lic} (?:agreement|v3)|inc {lic} agreement)
curl: curl: (?:the |under the )curl {lic}
ftl: freetype: freetype(?: project)? {lic}
ijg: jpeg: this software is based in part on the work of the independent jpeg group
imagemagick: imagemagick: imagemagick {lic}
info-zip: zip: info zip {lic}
tcl: tcl: tcl(?: tk)? {lic}
ofl-1-1: ofl font: (?:sil open font {lic}|ofl) {v}1 1
ofl: font: (?:sil )?open font {lic}
ubuntu-font-1: ubuntu: ubuntu font licen[cs]e
bitstream-vera: bitstream: bitstream vera fonts? (?:{lic}|copyright)
lppl-1-3: latex lppl: (?:latex project public {lic}|lppl) {v}1 3[abc]?
lppl: latex: latex project public {lic}
mulanpsl-2: mulan: mulan (?:psl|permissive software {lic}) ?v?2
blueoak-1: oak: blue oak model {lic}
elastic-2: elastic: elastic {lic} (?:{v}2(?: 0)?|2 0)
sspl-1: side sspl: (?:server side public {lic}|sspl)(?: {v}1)?
polyform-noncommercial-1: polyform: polyform noncommercial {lic}
polyform-small-business-1: polyform: polyform small business {lic}
prosperity-3: prosperity: prosperity public {lic}
parity-7: parity: parity public {lic}
hippocratic-2-1: hippocratic: hippocratic {lic}
commons-clause: clause: commons clause {lic} condition
fair: fair: fair {lic} usage of the works is permitted
fsl-1-1: functional: functional source {lic}
watcom-1: watcom: sybase open watcom public {lic}
naumen: naumen: naumen public {lic}
nokia: nokia: nokia open source {lic}
oclc-2: oclc: oclc research public {lic}
frameworx-1: frameworx: frameworx open {lic}
entessa: entessa: entessa public {lic}
motosoto: motosoto: motosoto open source {lic}
simpl-2: simple: simple public {lic}
xnet: net: x net {lic}
vsl-1: vovida: vovida software {lic}
catosl-1-1: computer: computer associates trusted open source {lic}
lucent-1-2: lucent: lucent public {lic}
ogl-3: government ogl: (?:open government licen[cs]e|ogl) {v}3(?: 0)?
ogl: government: open government licen[cs]e
etalab-2: etalab ouverte: (?:licence ouverte|etalab)(?: open licence)? {v}2(?: 0)?
etalab: ouverte: licence ouverte
dl-de-by-2: datenlizenz: datenlizenz deutschland namensnennung {v}2 0
dl-de-zero-2: datenlizenz: datenlizenz deutschland zero {v}2 0
cc0-1: cc0: cc0(?: {v}?1 0)?(?: universal)?
cc0-1: publicdomain: creativecommons org publicdomain zero 1 0
cc0-1: creative: creative commons zero
cc-pdm-1: publicdomain: creativecommons org publicdomain mark 1 0
cc-by-nc-nd: cc: cc by nc nd(?: {v}[1-4] [05])?
cc-by-nc-nd: creativecommons: creativecommons org {lic}s by nc nd
cc-by-nc-nd: creative: creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works?)?
cc-by-nc-nd: creative: creative commons (?:paternité|attribution) pas d utilisation commerciale pas de modification
cc-by-nc-sa: cc: cc by nc sa(?: {v}[1-4] [05])?
cc-by-nc-sa: creativecommons: creativecommons org {lic}s by nc sa
cc-by-nc-sa: creative: creative commons attribution non ?commercial share ?alike
cc-by-nc-sa: creative: creative commons namensnennung nicht kommerziell weitergabe unter gleichen bedingungen
cc-by-nc: cc: cc by nc(?: {v}[1-4] [05])?
cc-by-nc: creativecommons: creativecommons org {lic}s by nc
cc-by-nc: creative: creative commons attribution non ?commercial
cc-by-nc: creative: creative commons (?:namensnennung nicht kommerziell|reconocimiento no comercial|attribution pas d utilisation commerciale)
cc-by-nd: cc: cc by nd(?: {v}[1-4] [05])?
cc-by-nd: creativecommons: creativecommons org {lic}s by nd
cc-by-nd: creative: creative commons attribution no ?deriv(?:ative)?s?(?: works?)?
cc-by-sa: cc: cc by sa(?: {v}[1-4] [05])?
cc-by-sa: creativecommons: creativecommons org {lic}s by sa
cc-by-sa: creative: creative commons attribution share ?alike
cc-by-sa: creative: creative commons (?:namensnennung weitergabe unter gleichen bedingungen|reconocimiento compartir igual|attribution partage dans les mêmes conditions)
cc-by: cc: cc by(?: {v}[1-4] [05])
cc-by: creativecommons: creativecommons org {lic}s by [1-4] [05]
cc-by: creative: creative commons (?:attribution|namensnennung|reconocimiento)
cc-sampling: creative: creative commons sampling(?: plus)?
cc: creative: (?:a|the|under|unter|bajo|sous) creative commons {lic}
odbl-1: database odbl: (?:open database {lic}|odbl)(?: {v}1 0)?
odc-by-1: commons odc: (?:open data commons attribution {lic}|odc by(?: 1 0)?)
pddl-1: pddl commons: (?:open data commons public domain dedication(?: and {lic})?|pddl(?: 1 0)?)
cdla-permissive-2: community cdla: (?:community data {lic} agreement permissive|cdla permissive) {v}2 0
cdla-permissive-1: community cdla: (?:community data {lic} agreement permissive|cdla permissive)
cdla-sharing-1: community cdla: (?:community data {lic} agreement sharing|cdla sharing)
openrail: openrail rail responsible: (?:creativeml )?(?:bigscience )?(?:open ?rail(?: m)?|responsible ai {lic})(?: {lic})?
llama: llama: llama [234](?: [123])? community {lic}
gemma: gemma: gemma terms of use
free-art-1-3: art: free art {lic}(?: {v}?1 3)?
design-science: design: design science {lic}
opl-1: publication: open publication {lic}
oml: music: (?:green |yellow |blue )?open music {lic}
against-drm: drm: against drm {lic}
game-1-0a: game gaming: open gam(?:e|ing) {lic}
tapr-ohl-1: tapr: tapr open hardware {lic}
cern-ohl-s-2: cern: cern (?:open hardware licence {v}2 strongly reciprocal|ohl s 2 0)
cern-ohl-w-2: cern: cern (?:open hardware licence {v}2 weakly reciprocal|ohl w 2 0)
cern-ohl-p-2: cern: cern (?:open hardware licence {v}2 permissive|ohl p 2 0)
cern-ohl-1-2: cern: cern open hardware licence
solderpad-2: solderpad: solderpad hardware {lic}
public-domain: domain: (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
public-domain: domain: (?:this (?:work|file|text|software|document|image)|it) is in the public domain
public-domain: gemeinfrei: (?:dieses werk|dieser text) ist gemeinfrei
public-domain: dominio: (?:esta obra|este texto) es de dominio público
public-domain: domaine: (?:cette œuvre|ce texte) est dans le domaine public
all-rights-reserved: reserved: all rights reserved
all-rights-reserved: vorbehalten: alle rechte vorbehalten
all-rights-reserved: réservés: tous droits réservés
all-rights-reserved: reservados: todos los derechos reservados
proprietary: proprietary: this (?:software|document|work) is proprietary and confidential
proprietary: prior: no part of this (?:publication|book|document|work) may be reproduced .{0,80}?without (?:the )?prior (?:written )?permission
proprietary: unauthorized: unauthorized copying of this file via any medium is strictly prohibited
evaluation-only: evaluation: {lic}d for (?:internal )?evaluation (?:purposes )?only
research-only: research: for (?:non ?commercial )?research (?:purposes|use) only
personal-use: personal: for personal (?:and )?non ?commercial use only
"""
