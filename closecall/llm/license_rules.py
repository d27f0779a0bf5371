"""License detection rules, defined as tables of label, keywords and regular expression.

Patterns match whole words of the normalised text, where `Apache License, Version 2.0` becomes
`apache license version 2 0`. Keywords act as a prefilter: a rule only runs on texts in which a word
starts with one of its keywords, so every match of the pattern must contain one. Within a table,
earlier rows win ties.
"""

import re
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """How precisely a signature type identifies a license. Higher values take precedence."""

    HINT = 1
    FAMILY = 2
    WORDING = 3
    NAME = 4
    IDENTIFIER = 5


class LicenseRule(NamedTuple):
    """A license detection rule. Detections from a pinned rule are never suppressed."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    pinned: bool = False


def make_phrase_rule(label: str, phrase: str) -> LicenseRule:
    """Create a pinned rule that matches every occurrence of the lowercase `phrase`."""
    return LicenseRule(
        label, Priority.FAMILY, (phrase,), re.escape(phrase), pinned=True
    )


PATTERN_MACROS = {
    "LIC": "licen[cs]e",
    "VER": "(?:version |ver |v |v)?",
    "SPDX": "spdx license identifier",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "NONCOM": "non ?commercial",
    "NODERIV": "no ?deriv(?:s|atives|ative works)",
    "ALIKE": "share ?alike",
}

# SPDX identifiers and license URLs.
IDENTIFIER_SIGNATURES = r"""
0bsd               spdx                 SPDX 0bsd
afl-3              spdx                 SPDX afl 3 0
agpl-3-or-later    spdx                 SPDX agpl 3 0 or later
agpl-3             spdx                 SPDX agpl 3 0( only)?
apache-1.1         spdx                 SPDX apache 1 1
apache-2           spdx                 SPDX apache 2 0
artistic-2         spdx                 SPDX artistic 2 0
boost-1            spdx                 SPDX bsl 1 0
bsd-2-clause       spdx                 SPDX bsd 2 clause
bsd-3-clause       spdx                 SPDX bsd 3 clause
bsd-4-clause       spdx                 SPDX bsd 4 clause
busl-1.1           spdx                 SPDX busl 1 1
cc-by-4            spdx                 SPDX cc by 4 0
cc-by-sa-4         spdx                 SPDX cc by sa 4 0
cc0                spdx                 SPDX cc0 1 0
cddl-1             spdx                 SPDX cddl 1 [01]
epl-1              spdx                 SPDX epl 1 0
epl-2              spdx                 SPDX epl 2 0
eupl-1.2           spdx                 SPDX eupl 1 2
gpl-2-or-later     spdx                 SPDX gpl 2 0 or later
gpl-2              spdx                 SPDX gpl 2 0( only)?
gpl-3-or-later     spdx                 SPDX gpl 3 0 or later
gpl-3              spdx                 SPDX gpl 3 0( only)?
isc                spdx                 SPDX isc
lgpl-2.1-or-later  spdx                 SPDX lgpl 2 1 or later
lgpl-2.1           spdx                 SPDX lgpl 2 1( only)?
lgpl-3-or-later    spdx                 SPDX lgpl 3 0 or later
lgpl-3             spdx                 SPDX lgpl 3 0( only)?
mit-0              spdx                 SPDX mit 0
mit                spdx                 SPDX mit
mpl-2              spdx                 SPDX mpl 2 0
ofl-1.1            spdx                 SPDX ofl 1 1
unlicense          spdx                 SPDX unlicense
zlib               spdx                 SPDX zlib
agpl               gnu org              gnu org licenses agpl
agpl-3             gnu org              gnu org licenses agpl 3 0
apache-1.1         apache org           apache org licenses license 1 1
apache-2           apache org           apache org licenses license 2 0
boost-1            boost org            boost org license 1 0 txt
bsd-2-clause       opensource org       opensource org licenses? bsd 2 clause
bsd-3-clause       opensource org       opensource org licenses? bsd 3 clause
cc-by              creativecommons      creativecommons org licenses by \d \d
cc-by-nc           creativecommons      creativecommons org licenses by nc \d \d
cc-by-nc-nd        creativecommons      creativecommons org licenses by (nc nd|nd nc) \d \d
cc-by-nc-sa        creativecommons      creativecommons org licenses by nc sa \d \d
cc-by-nd           creativecommons      creativecommons org licenses by nd \d \d
cc-by-sa           creativecommons      creativecommons org licenses by sa \d \d
cc0                creativecommons      creativecommons org publicdomain zero 1 0
epl-1              eclipse org          eclipse org legal epl v10
epl-2              eclipse org          eclipse org legal epl (2 0|v20)
gfdl               gnu org              gnu org (licenses|copyleft) fdl
gpl-2              gnu org              gnu org licenses (old licenses )?gpl 2 0
gpl-3              gnu org              gnu org licenses gpl 3 0
isc                opensource org       opensource org licenses? isc
lgpl-2.1           gnu org              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3             gnu org              gnu org licenses lgpl 3 0
lppl               latex project        latex project org lppl
mit                opensource org       opensource org licenses? mit
mpl-1.1            mozilla org          mozilla org mpl (mpl )?1 1
mpl-2              mozilla org          mozilla org (en us )?mpl 2 0
odbl               opendatacommons      opendatacommons org licenses odbl
odc-by             opendatacommons      opendatacommons org licenses by
ofl                scripts sil          scripts sil org ofl
ogl-uk             nationalarchives     nationalarchives gov uk doc open government licence
pddl               opendatacommons      opendatacommons org licenses pddl
php-3              php net              php net license 3 01?
public-domain      creativecommons      creativecommons org publicdomain mark 1 0
unlicense          unlicense org        unlicense org
wtfpl              wtfpl net            wtfpl net
"""

# Names that identify one specific license, usually by including its version.
NAME_SIGNATURES = r"""
0bsd               zero clause,0bsd     zero clause bsd|0bsd
afl-2.1            academic free        academic free LIC VER2 1
afl-3              academic free        academic free LIC (afl )?VER3( 0)?
agpl-1             affero               affero general public LIC VER1( 0)?
agpl-3-or-later    affero               affero general public LIC VER3( 0)? LATER
agpl-3-or-later    affero               affero general public LIC (\w+ ){7}either version 3
agpl-3             affero               affero (general public LIC|gpl) VER3( 0)?
agpl-3             agpl                 agpl ?VER3( 0)?
apache-1           apache               apache (software )?LIC VER1 0
apache-1.1         apache               apache (software )?LIC VER1 1
apache-2           apache               apache (software |public )?LIC VER2( 0)?
apache-2           apache               apache VER2( 0)? LICd?
apsl-2             apple public         apple public source LIC VER2( 0)?
artistic-1         artistic licen       artistic LIC VER1( 0)?
artistic-2         artistic licen       artistic LIC VER2( 0)?
blueoak-1          blue oak             blue oak model LIC( VER1 0 0)?
boost-1            boost software       boost software LIC( VER1 0)?
bsd-2-clause       bsd                  bsd (2|two) clause|(2|two) clause bsd
bsd-2-clause       bsd,freebsd          (simplified bsd|freebsd) LIC
bsd-3-clause       bsd                  bsd (3|three) clause|(3|three) clause bsd
bsd-3-clause       bsd                  (new|modified|revised) bsd LIC
bsd-3-clear        bsd                  clear bsd LIC|bsd 3 clause clear
bsd-4-clause       bsd                  bsd (4|four) clause|(4|four) clause bsd|original bsd LIC
busl-1.1           business source      business source LIC( VER1 1)?
cc-by-2            cc by                cc by VER2 [05]
cc-by-3            cc by                cc by VER3 0
cc-by-3            commons attribution  creative commons attribution (LIC )?VER3 0
cc-by-4            cc by                cc by VER4 0
cc-by-4            commons attribution  creative commons attribution (LIC )?VER4 0
cc-by-nc-2         cc by nc             cc by nc VER2 [05]
cc-by-nc-3         cc by,attribution    (cc by nc|attribution NONCOM) VER3 0
cc-by-nc-4         cc by,attribution    (cc by nc|attribution NONCOM) VER4 0
cc-by-nc-nd-2      cc by nc             cc by nc nd VER2 [05]
cc-by-nc-nd-3      cc by,attribution    (cc by nc nd|attribution NONCOM NODERIV) VER3 0
cc-by-nc-nd-4      cc by,attribution    (cc by nc nd|attribution NONCOM NODERIV) VER4 0
cc-by-nc-sa-2      cc by nc             cc by nc sa VER2 [05]
cc-by-nc-sa-3      cc by,attribution    (cc by nc sa|attribution NONCOM ALIKE) VER3 0
cc-by-nc-sa-4      cc by,attribution    (cc by nc sa|attribution NONCOM ALIKE) VER4 0
cc-by-nd-2         cc by nd             cc by nd VER2 [05]
cc-by-nd-3         cc by,attribution    (cc by nd|attribution NODERIV) VER3 0
cc-by-nd-4         cc by,attribution    (cc by nd|attribution NODERIV) VER4 0
cc-by-sa-2         cc by sa             cc by sa VER2 [05]
cc-by-sa-3         cc by,attribution    (cc by sa|attribution ALIKE) VER3 0
cc-by-sa-4         cc by,attribution    (cc by sa|attribution ALIKE) VER4 0
cc0                cc0,commons zero     cc0( 1 0)?( universal)?|creative commons zero
cddl-1             cddl                 cddl VER1 [01]
cddl-1             common development   common development and distribution LIC VER1 [01]
cdla-permissive    permissive           (cdla|community data LIC agreement) permissive
cdla-sharing       cdla,community data  (cdla|community data LIC agreement) sharing
cecill-2           cecill               cecill (LIC )?VER2( [01])?
cecill-b           cecill               cecill b
cecill-c           cecill               cecill c
cpal-1             common public        common public attribution LIC( VER1 0)?
cpl-1              common public        common public LIC( VER1 0)?
dl-de-by-2         datenlizenz          datenlizenz deutschland (\S )?namensnennung
ecl-2              educational comm     educational community LIC VER2( 0)?
elastic-2          elastic licen        elastic LIC VER2( 0)?
epl-1              eclipse public,epl   (eclipse public LIC|epl) VER1 0
epl-2              eclipse public,epl   (eclipse public LIC|epl) VER2 0
etalab-2           licence ouverte      licence ouverte (etalab )?VER2 0
eupl-1.1           union public,eupl    (european union public LIC|eupl) VER1 1
eupl-1.2           union public,eupl    (european union public LIC|eupl) VER1 2
gfdl-1.1           free document,gfdl   (free documentation LIC|gfdl) VER1 1
gfdl-1.2           free document,gfdl   (free documentation LIC|gfdl) VER1 2
gfdl-1.3           free document,gfdl   (free documentation LIC|gfdl) VER1 3
gpl-1              general public       general public LIC VER1( 0)?
gpl-2-or-later     general public       general public LIC VER2( 0)? LATER
gpl-2-or-later     general public       general public LIC (\w+ ){7}either version 2
gpl-2-or-later     gpl                  gpl ?VER2( 0)? LATER
gpl-2              general public       general public LIC (gpl )?VER2( 0)?
gpl-2              general public       version 2 of the gnu general public LIC
gpl-2              gpl                  gpl ?VER2( 0)?
gpl-3-or-later     general public       general public LIC VER3( 0)? LATER
gpl-3-or-later     general public       general public LIC (\w+ ){7}either version 3
gpl-3-or-later     gpl                  gpl ?VER3( 0)? LATER
gpl-3              general public       general public LIC (gpl )?VER3( 0)?
gpl-3              general public       version 3 of the gnu general public LIC
gpl-3              gpl                  gpl ?VER3( 0)?
ipl-1              ibm public           ibm public LIC( VER1 0)?
lgpl-2-or-later    general public       (library|lesser) general public LIC VER2( 0)? LATER
lgpl-2-or-later    either version       (library|lesser) general public (\w+ ){8}either version 2
lgpl-2             general public       (library|lesser) general public LIC VER2( 0)?
lgpl-2.1-or-later  lesser general,lgpl  (lesser general public LIC |lgpl ?)VER2 1 LATER
lgpl-2.1-or-later  lesser general       lesser general public LIC (\w+ ){7}either version 2 1
lgpl-2.1           lesser g,lgpl        (lesser general public LIC |lesser gpl |lgpl ?)VER2 1
lgpl-3-or-later    lesser general,lgpl  (lesser general public LIC |lgpl ?)VER3( 0)? LATER
lgpl-3-or-later    lesser general       lesser general public LIC (\w+ ){7}either version 3
lgpl-3             lesser g,lgpl        (lesser general public LIC |lesser gpl |lgpl ?)VER3( 0)?
lppl-1.3           latex project,lppl   (latex project public LIC|lppl) VER1 3[abc]?
mit-0              mit no attribution   mit no attribution( LIC)?
mpl-1              mozilla public,mpl   (mozilla public LIC|mpl) VER1 0
mpl-1.1            mozilla public,mpl   (mozilla public LIC|mpl) VER1 1
mpl-2              mozilla public,mpl   (mozilla public LIC |mpl ?)VER2( 0)?
ms-pl              microsoft public     microsoft public LIC( ms pl)?
ms-rl              microsoft recip      microsoft reciprocal LIC( ms rl)?
mulanpsl-2         mulan                mulan ?(psl|permissive software LIC) VER2
ncsa               ncsa                 (university of illinois )?ncsa open source LIC
odbl-1             open database,odbl   (open database LIC|odbl) VER1 0
ofl-1.1            open font,ofl        (open font LIC|ofl) VER1 1
ogl-canada         open government      open government licence (\S )?canada
ogl-uk-3           open government      open government licence VER3( 0)?
osl-3              open software        open software LIC VER3( 0)?
php-3              php licen            php LIC VER3 01?|version 3 01? of the php LIC
polyform-nc        polyform             polyform NONCOM( LIC)?
psf-2              python software      python software foundation LIC( VER2)?
sspl-1             server side,sspl     server side public LIC( VER1)?|sspl VER1
upl-1              universal permiss    universal permissive LIC( VER1 0)?
zpl-2.1            zope public          zope public LIC (zpl )?VER2 1
"""

# Excerpts from the license texts themselves.
TEXT_SIGNATURES = r"""
agpl               interacting with it  all users interacting with it remotely through a computer
apache-2           except in compliance  you may not use this file except in compliance with the LIC
apache-2           use reproduction     terms and conditions for use reproduction and distribution
artistic           semblance of         maintains some semblance of artistic control over
beerware           buy me a beer        you can buy me a beer in return
boost-1            person or organi     to any person or organization obtaining a copy of the
bsd                source and binary    redistribution and use in source and binary forms
bsd                must retain the      redistributions of source code must retain the above
bsd-3-clause       endorse or promote   neither the name of (\S+ ){1,16}to endorse or promote
bsd-4-clause       advertising mat      all advertising materials mentioning features or use of
busl-1.1           additional use       additional use grant (\S+ ){1,80}change date
cc0                neighboring rights   waived all copyright and related or neighboring rights
cddl               cddl header          include this cddl header in each file
creative-commons   licensed rights      by exercising the licensed rights defined below you accept
fsf-all-permissive  without royalty     permitted in any medium without royalty provided the
fsf-unlimited      unlimited permiss    gives unlimited permission to copy (and or )?distribute
gfdl               invariant sections   with no invariant sections (with )?no front cover texts
gpl-2              take away your       licenses for most software are designed to take away your
gpl-3              free copyleft        is a free copyleft LIC for software and other kinds of works
hpnd               written prior        not be used in advertising (\S+ ){5,14}written prior
isc                or without fee       for any purpose with or without fee is hereby granted
json               good not evil        the software shall be used for good not evil
mit                hereby granted       hereby granted free of charge to any person obtaining a copy
mit                substantial portion  included in all copies or substantial portions of the
mpl-2              copy of the mpl      if a copy of the mpl was not distributed with this file
ncsa               deal with the soft   to deal with the software without restriction
ofl                reserved font        with reserved font names?
openssl            openssl project      includes software developed by the openssl project
postgresql         written agreement    without fee and without a written agreement is hereby
sqlite-blessing    here is a blessing   in place of a legal notice here is a blessing
unlicense          unencumbered         free and unencumbered software released into the public
zlib               not be misrepres     the origin of this software must not be misrepresented
"""

# License names without a version.
FAMILY_SIGNATURES = r"""
afl                academic free        academic free LIC
agpl               affero,agpl          (gnu )?affero (general public LIC|gpl)|agpl
apache             apache               apache (software )?LICd?
apsl               apple public         apple public source LIC
artistic           artistic licen       (perl|under the) artistic LIC
artistic           same terms as perl   under the same terms as perl itself
beerware           beer                 beer ?ware LIC
cc-by              cc by                cc by LICd?|under (a |the )?cc by(?! (nc|nd|sa) )
cc-by              commons attribution  commons attribution
cc-by              commons namens       creative commons namensnennung
cc-by              commons atribuci     creative commons atribución
cc-by-nc           cc by nc             cc by nc
cc-by-nc           attribution non      (commons )?attribution NONCOM
cc-by-nc           attribution pas      (commons )?attribution pas d.utilisation commerciale
cc-by-nc-nd        cc by nc nd          cc by nc nd
cc-by-nc-nd        attribution non      (commons )?attribution NONCOM NODERIV
cc-by-nc-sa        cc by nc sa          cc by nc sa
cc-by-nc-sa        attribution non      (commons )?attribution NONCOM ALIKE
cc-by-nd           cc by nd             cc by nd
cc-by-nd           attribution no       (commons )?attribution NODERIV
cc-by-sa           cc by sa             cc by sa
cc-by-sa           attribution share    (commons )?attribution ALIKE
cddl               common devel,cddl    common development and distribution LIC|cddl
cecill             cecill               cecill
commons-clause     commons clause       commons clause( LIC condition)?
epl                eclipse public       eclipse public LIC
eupl               union public,eupl    european union public LIC|eupl
free-art           free art,art libre   free art LIC|licence art libre
gfdl               free document,gfdl   gnu free documentation LIC|gfdl
gpl                general public       general public LIC
gpl                gpl                  (gnu|under the) gpl|gpl LICd?
gpl                licence publique     licence publique générale gnu
gpl                licencia pública     licencia pública general (de )?gnu
isc                isc licen            isc LICd?
lgpl               general public,lgpl  (lesser|library) general public LIC|lgpl
llama-community    llama                llama \d( \d)? community LIC
lppl               latex project        latex project public LIC
mit                mit licen            mit LICd?
mit                expat licen,x11      (expat|mit x11|x11) LIC
mit                mit lizenz           mit lizenz veröffentlicht|unter der mit lizenz
mit                licen                (LIC|licencia|licenza|licensed under) mit
mpl                mozilla public       mozilla public LIC
odbl               open database,odbl   open database LIC|odbl
odc-by             open data comm       open data commons attribution LIC
ofl                open font            (sil )?open font LIC
ogl-uk             open government      open government licence
openrail           openrail,open rail   (creativeml|bigscience|bigcode) open ?rail( m)?
openssl            openssl licen        openssl LIC
pddl               domain dedication    public domain dedication and LIC
postgresql         postgresql licen     postgresql LIC
ruby               ruby licen           ruby LIC
unlicense          unlicense            the unlicense
w3c                w3c                  w3c (software|document) (and document |notice and )?LIC
wtfpl              wtfpl                wtfpl
zlib               zlib                 zlib (libpng )?LIC
"""

# Copyright and usage statements that do not name a specific license.
HINT_SIGNATURES = r"""
all-rights-reserved  rights reserved    all rights reserved
all-rights-reserved  rechte vorbehalten  alle rechte vorbehalten
all-rights-reserved  tous droits        tous droits r[eéÉ]serv[eéÉ]s
all-rights-reserved  derechos reserv    todos los derechos reservados
all-rights-reserved  diritti riservati  tutti i diritti riservati
all-rights-reserved  direitos reserv    todos os direitos reservados
all-rights-reserved  rechten voorbeh    alle rechten voorbehouden
copyright          copyright            copyright (c |© )?(19|20)\d\d
copyright          ©                    © ?(19|20)\d\d
copyright          urheberrechtlich     urheberrechtlich geschützt
creative-commons   creative commons     creative commons(?! attribution )
creative-commons   some rights          some rights reserved
no-reproduction    may be reproduced    no part of this (\S+ ){1,4}may be reproduced
no-reproduction    may not be           may not be (reproduced|redistributed|republished)
no-reproduction    unauthori            unauthori[sz]ed (copying|reproduction) (\S+ ){0,9}prohibited
no-text-mining     data mining          text and data mining (\S+ ){0,6}(prohibited|reserved)
non-commercial     non                  for (personal )?NONCOM (use|purposes) only
proprietary        proprietary          proprietary and confidential|confidential and proprietary
proprietary        end user licen       end user LIC agreement
public-domain      public domain        (released|placed|dedicated) (in|into|to) the public domain
public-domain      public domain        (work|file|text|code|software) is in the public domain
research-only      for research,for ac  for (research|academic) (use|purposes) only
"""


def _parse_rules(table: str, priority: Priority) -> list[LicenseRule]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = re.split(" {2,}", line)
        expanded = re.sub(
            "|".join(PATTERN_MACROS), lambda match: PATTERN_MACROS[match[0]], pattern
        )
        rules.append(LicenseRule(label, priority, tuple(keywords.split(",")), expanded))
    return rules


RULES = (
    *_parse_rules(IDENTIFIER_SIGNATURES, Priority.IDENTIFIER),
    *_parse_rules(NAME_SIGNATURES, Priority.NAME),
    *_parse_rules(TEXT_SIGNATURES, Priority.WORDING),
    *_parse_rules(FAMILY_SIGNATURES, Priority.FAMILY),
    *_parse_rules(HINT_SIGNATURES, Priority.HINT),
)
