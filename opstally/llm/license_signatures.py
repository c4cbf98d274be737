"""Signatures for detecting licences and rights statements, most specific first.

Each pattern is a regular expression over normalised text: lower-cased, stripped of ASCII
punctuation and single-spaced, so "GPL-2.0+" becomes "gpl 2 0". Patterns match whole words only,
and every match must contain one of the signature's keywords as a word.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A detection rule. ``confidence`` is how likely ``label`` applies to a matching text."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def _parse_signatures(confidence: float, table: str) -> tuple[Signature, ...]:
    """Parse one signature per line: label, comma-separated keywords and pattern.

    ``LICENSE`` expands to both spellings, and ``VERSION`` to an optional version number prefix.
    """
    table = table.replace("LICENSE", "licen[cs]e").replace(
        "VERSION ", "(?:version |v |v)?"
    )
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return tuple(
        Signature(label, tuple(keywords.split(",")), pattern, confidence)
        for label, keywords, pattern in rows
    )


# Clauses quoted from the licence texts.
CLAUSES = _parse_signatures(
    0.99,
    """
    mit             hereby          permission is hereby granted free of charge to any person obtaining
    mit             substantial     shall be included in all copies or substantial portions of the software
    isc             hereby          with or without fee is hereby granted provided that the above copyright
    0bsd            hereby          with or without fee is hereby granted the software is provided as is
    bsl-1.0         organization    free of charge to any person or organization obtaining a copy
    bsd-4-clause    advertising     all advertising materials mentioning features or use of this software
    bsd-3-clause    endorse         may (?:not )?be used to endorse or promote products derived from
    bsd             redistribution  redistribution and use in source and binary forms
    zlib            misrepresented  the origin of this software must not be misrepresented
    unlicense       unencumbered    this is free and unencumbered software released into the public domain
    apache-2.0      asf             licensed to the apache software foundation asf under one or more
    apache-2.0      reproduction    terms and conditions for use reproduction and distribution
    mpl-2.0         mpl             if a copy of the mpl was not distributed with this file
    agpl-3.0        interaction     remote network interaction use with the gnu general public license
    gfdl            invariant       with no invariant sections no front cover texts
    ofl             reserved        with reserved font names?
    json            evil            the software shall be used for good not evil
    beerware        beer            you can buy me a beer in return
    postgresql      hereby          without fee and without a written agreement is hereby granted
    hpnd            hereby          its documentation for any purpose and without fee is hereby granted
    fsf-permissive  royalty         are permitted in any medium without royalty provided the copyright
    fsf-unlimited   unlimited       gives unlimited permission to copy (?:and or )?distribute
    cc0-1.0         waived          has waived all copyright and related or neighbou?ring rights
    blessing        blessing        in place of a legal notice here is a blessing
    artistic        perl            under the same terms as perl itself
    ruby            ruby            under the same terms (?:as|of) ruby
    """,
)

# Licence names with a version or variant.
VERSIONED_NAMES = _parse_signatures(
    0.95,
    """
    agpl-3.0      affero          (?:gnu )?affero (?:gnu )?general public LICENSE VERSION 3(?: 0)?
    agpl-3.0      affero          affero general public LICENSE as published by(?: [a-z]+){4,5} version 3
    agpl-3.0      agpl,agplv3     (?:gnu )?(?:agpl VERSION 3(?: 0)?|agplv3)
    agpl-1.0      affero          affero general public LICENSE VERSION 1(?: 0)?
    lgpl-3.0      lesser          (?:gnu )?lesser general public LICENSE VERSION 3(?: 0)?
    lgpl-3.0      lesser          lesser general public LICENSE as published by(?: [a-z]+){4,5} version 3
    lgpl-3.0      lgpl,lgplv3     (?:gnu )?(?:lgpl VERSION 3(?: 0)?|lgplv3)
    lgpl-2.1      lesser          (?:gnu )?lesser general public LICENSE VERSION 2 1
    lgpl-2.1      lesser          lesser general public LICENSE as published by(?: [a-z]+){4,5} version 2 1
    lgpl-2.1      lgpl,lgplv2     (?:gnu )?(?:lgpl VERSION 2|lgplv2) 1
    lgpl-2.0      library,lesser  (?:gnu )?(?:library|lesser) general public LICENSE VERSION 2(?: 0)?
    lgpl-2.0      library         library general public LICENSE as published by(?: [a-z]+){4,5} version 2
    lgpl-2.0      lgpl,lgplv2     (?:gnu )?(?:lgpl VERSION 2(?: 0)?|lgplv2)
    gpl-3.0       general         (?:gnu )?general public LICENSE (?:gpl )?VERSION 3(?: 0)?
    gpl-3.0       published       general public LICENSE as published by(?: [a-z]+){4,5} version 3
    gpl-3.0       gpl,gplv3,gpl3  (?:gnu )?(?:gpl VERSION 3(?: 0)?|gplv?3)
    gpl-3.0       gnu             version 3 of the gnu general public LICENSE
    gpl-2.0       general         (?:gnu )?general public LICENSE (?:gpl )?VERSION 2(?: 0)?
    gpl-2.0       published       general public LICENSE as published by(?: [a-z]+){4,5} version 2
    gpl-2.0       gpl,gplv2,gpl2  (?:gnu )?(?:gpl VERSION 2(?: 0)?|gplv?2)
    gpl-2.0       gnu             version 2 of the gnu general public LICENSE
    gpl-1.0       general,gpl     (?:gnu )?(?:general public LICENSE|gpl) VERSION 1(?: 0)?
    gfdl-1.3      documentation,gfdl  (?:gnu free documentation LICENSE|gfdl) VERSION 1 3
    gfdl-1.2      documentation,gfdl  (?:gnu free documentation LICENSE|gfdl) VERSION 1 2
    gfdl-1.1      documentation,gfdl  (?:gnu free documentation LICENSE|gfdl) VERSION 1 1
    apache-2.0    apache          apache (?:software )?LICENSE VERSION 2(?: 0)?
    apache-2.0    apache          apache org licenses license 2 0
    apache-2.0    apache          apache VERSION 2(?: 0)? licen[cs]ed?
    apache-2.0    apache          (?:identifier|LICENSE|under(?: the)?) apache VERSION 2(?: 0)?
    apache-1.1    apache          apache (?:software )?LICENSE VERSION 1 1
    apache-1.0    apache          apache (?:software )?LICENSE VERSION 1 0
    mpl-2.0       mozilla,mpl     (?:mozilla public LICENSE|mpl) VERSION 2 0
    mpl-1.1       mozilla,mpl     (?:mozilla public LICENSE|mpl) VERSION 1 1
    mpl-1.0       mozilla,mpl     (?:mozilla public LICENSE|mpl) VERSION 1 0
    epl-2.0       eclipse,epl     (?:eclipse public LICENSE|epl) VERSION 2 0
    epl-1.0       eclipse,epl     (?:eclipse public LICENSE|epl) VERSION 1 ?0
    eupl-1.2      union,eupl      (?:european union public LICENSE|eupl) VERSION 1 2
    eupl-1.1      union,eupl      (?:european union public LICENSE|eupl) VERSION 1 1
    cddl-1.1      distribution,cddl  (?:common development and distribution LICENSE|cddl) VERSION 1 1
    cddl-1.0      distribution,cddl  (?:common development and distribution LICENSE|cddl) VERSION 1 0
    artistic-2.0  artistic        artistic (?:LICENSE )?VERSION 2 0
    artistic-1.0  artistic        artistic (?:LICENSE )?VERSION 1 0
    afl-3.0       academic,afl    (?:academic free LICENSE|afl) VERSION 3 0
    afl-2.1       academic,afl    (?:academic free LICENSE|afl) VERSION 2 1
    osl-3.0       software,osl    (?:open software LICENSE|osl) VERSION 3 0
    ecl-2.0       educational,ecl  (?:educational community LICENSE|ecl) VERSION 2 0
    bsl-1.0       boost,bsl       (?:boost software LICENSE|bsl) VERSION 1 0
    busl-1.1      business,busl   (?:business source LICENSE|busl) VERSION 1 1
    elastic-2.0   elastic         elastic LICENSE VERSION 2(?: 0)?
    ofl-1.1       font,ofl        (?:sil )?(?:open font LICENSE|ofl) VERSION 1 1
    lppl-1.3      latex,lppl      (?:latex project public LICENSE|lppl) VERSION 1 3[abc]?
    php-3.01      php             php LICENSE VERSION 3 01|version 3 01 of the php LICENSE
    zpl-2.1       zope,zpl        (?:zope public LICENSE|zpl) VERSION 2 1
    cecill-2.1    cecill          cecill (?:LICENSE )?VERSION 2 1
    cecill-b      cecill          cecill b
    cecill-c      cecill          cecill c
    mulan-2.0     mulan,mulanpsl  (?:mulan permissive software LICENSE|mulan ?psl) VERSION 2
    ogl-3.0       government,ogl  (?:open government LICENSE|ogl(?: uk)?) VERSION 3(?: 0)?
    bsd-4-clause  bsd             bsd (?:4|four) clause|(?:4|four) clause bsd
    bsd-4-clause  bsd             original bsd LICENSE
    bsd-3-clause-clear  bsd       clear bsd LICENSE|bsd 3 clause clear
    bsd-3-clause  bsd             bsd (?:3|three) clause|(?:3|three) clause bsd
    bsd-3-clause  bsd             (?:new|modified|revised) bsd LICENSE
    bsd-2-clause-patent  bsd      bsd (?:2 clause )?(?:plus )?patent
    bsd-2-clause  bsd             bsd (?:2|two) clause|(?:2|two) clause bsd
    bsd-2-clause  bsd,freebsd     (?:simplified bsd|freebsd) LICENSE
    0bsd          bsd,0bsd        0bsd|bsd zero clause|zero clause bsd
    mit-0         mit             mit no attribution|(?:identifier|LICENSE) mit 0
    cc-by-nc-nd   nd              cc by nc nd
    cc-by-nc-sa   sa              cc by nc sa
    cc-by-nc      nc              cc by nc
    cc-by-nd      nd              cc by nd
    cc-by-sa      sa              cc by sa
    cc-by         cc              cc by [1-4] [05]
    cc-by-nc-nd   creativecommons  creativecommons org licenses by nc nd
    cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
    cc-by-nc      creativecommons  creativecommons org licenses by nc
    cc-by-nd      creativecommons  creativecommons org licenses by nd
    cc-by-sa      creativecommons  creativecommons org licenses by sa
    cc-by         creativecommons  creativecommons org licenses by
    cc0-1.0       creativecommons  creativecommons org publicdomain zero
    public-domain  creativecommons  creativecommons org publicdomain mark
    cc-by-nc-nd   attribution     attribution non ?commercial no ?deriv(?:s|atives|ative works)
    cc-by-nc-sa   attribution     attribution non ?commercial share ?alike
    cc-by-nc      attribution     attribution non ?commercial
    cc-by-nd      attribution     attribution no ?deriv(?:s|atives|ative works)
    cc-by-sa      attribution     attribution share ?alike
    cc-by-nc-nd   namensnennung   namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
    cc-by-nc-sa   namensnennung   namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
    cc-by-nc      namensnennung   namensnennung nicht ?kommerziell
    cc-by-nd      namensnennung   namensnennung keine ?bearbeitung(?:en)?
    cc-by-sa      namensnennung   namensnennung weitergabe unter gleichen bedingungen
    cc-by-nc-nd   commerciale     attribution pas d[ ’]utilisation commerciale pas de modification
    cc-by-nc-sa   commerciale     attribution pas d[ ’]utilisation commerciale partage dans les mêmes
    cc-by-nc      commerciale     attribution pas d[ ’]utilisation commerciale
    cc-by-nd      attribution     attribution pas de modification
    cc-by-sa      partage         attribution partage dans les mêmes conditions
    cc-by-nc-nd   atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial sin ?derivadas
    cc-by-nc-sa   atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial compartir ?igual
    cc-by-nc      atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial
    cc-by-nd      atribución,reconocimiento  (?:atribución|reconocimiento) sin ?derivadas
    cc-by-sa      atribución,reconocimiento  (?:atribución|reconocimiento) compartir ?igual
    cc-by         commons         creative commons (?:attribution|namensnennung|atribución|reconocimiento)
    cc0-1.0       cc0,commons     cc0(?: 1 0)?|creative commons zero
    """,
)

# Licence names without a version.
NAMES = _parse_signatures(
    0.9,
    """
    agpl          affero,agpl     (?:gnu )?(?:affero (?:general public LICENSE|gpl)|agpl)
    lgpl          lesser,library  (?:gnu )?(?:lesser|library) (?:general public LICENSE|gpl)
    lgpl          lgpl            (?:gnu )?lgpl
    ngpl          nethack         nethack general public LICENSE
    gpl           gnu             gnu (?:general public LICENSE|public LICENSE|gpl)
    gpl           gpl             under (?:the )?gpl|gpl licen[cs]ed?
    gpl           générale        licence publique générale gnu
    gpl           pública         licencia pública general (?:de )?gnu
    gfdl          documentation,gfdl  gnu free documentation LICENSE|gfdl
    mit           mit             mit (?:x11 |expat |style )?LICENSE|(?:is|are) mit licen[cs]ed
    mit           mit             (?:LICENSE identifier|org licenses|licen[cs]ed under(?: the)?) mit
    mit           expat           expat LICENSE
    x11           x11             x11 LICENSE
    isc           isc             isc LICENSE|LICENSE (?:identifier )?isc
    bsd           bsd             bsd (?:style |like )?licen[cs]ed?
    apache        apache          apache (?:software )?LICENSE
    mpl           mozilla         mozilla public LICENSE
    npl           netscape        netscape public LICENSE
    epl           eclipse         eclipse public LICENSE
    edl           eclipse         eclipse distribution LICENSE
    cpal          attribution     common public attribution LICENSE
    cpl           common          common public LICENSE
    ipl           ibm             ibm public LICENSE
    eupl          union,eupl      european union public LICENSE|eupl
    cddl          distribution    common development and distribution LICENSE
    spl           sun             sun public LICENSE
    sissl         standards       sun industry standards source LICENSE
    apsl          apple           apple public source LICENSE
    ms-pl         microsoft       microsoft (?:public|permissive) LICENSE
    ms-rl         microsoft       microsoft reciprocal LICENSE
    rpl           reciprocal      reciprocal public LICENSE
    rpsl          realnetworks    realnetworks public source LICENSE
    qpl           q               q public LICENSE
    lpl           lucent          lucent public LICENSE
    upl           permissive      universal permissive LICENSE
    artistic      artistic        (?:perl|clarified|under the(?: terms of the)?) artistic LICENSE
    afl           academic        academic free LICENSE
    osl           software        open software LICENSE
    ecl           educational     educational community LICENSE
    efl           eiffel          eiffel forum LICENSE
    bsl-1.0       boost           boost software LICENSE
    zlib          zlib            zlib (?:libpng )?LICENSE
    libpng        libpng          libpng LICENSE
    openssl       openssl,ssleay  (?:openssl|ssleay) LICENSE
    openldap      openldap        openldap public LICENSE
    postgresql    postgresql      postgresql LICENSE
    python        python,psf      (?:python software foundation|psf) LICENSE
    php           php             php LICENSE
    ruby          ruby            ruby LICENSE
    vim           vim             vim LICENSE
    zpl           zope            zope public LICENSE
    sleepycat     sleepycat       sleepycat (?:public )?LICENSE
    ncsa          ncsa            ncsa open source LICENSE
    nasa          nasa            nasa open source agreement
    w3c           w3c             w3c (?:software|document) (?:and document )?(?:notice and )?LICENSE
    unicode       unicode         unicode (?:inc |data files and software )?LICENSE
    icu           icu             icu LICENSE
    ftl           freetype        freetype (?:project )?LICENSE
    imagemagick   imagemagick     imagemagick LICENSE
    wxwindows     wxwindows       wxwindows (?:library )?LICENSE
    lppl          latex           latex project public LICENSE
    cecill        cecill          cecill LICENSE|LICENSE cecill
    blueoak       oak             blue oak model LICENSE
    cpol          project         code project open LICENSE
    cal           autonomy        cryptographic autonomy LICENSE
    hippocratic   hippocratic     hippocratic LICENSE
    unlicense     unlicense       the unlicense|unlicense org|identifier unlicense
    wtfpl         wtfpl           wtfpl
    beerware      beer,beerware   beer ?ware LICENSE
    sspl          server,sspl     server side public LICENSE|sspl
    busl          business        business source LICENSE
    fsl           functional      functional source LICENSE
    elastic       elastic         elastic LICENSE
    commons-clause  clause        commons clause (?:LICENSE|restriction)
    polyform-nc   polyform        polyform noncommercial
    polyform      polyform        polyform (?:shield|strict|perimeter|small business|free trial)
    openrail      openrail,rail   openrail|open rail (?:m|LICENSE)
    ofl           font            (?:sil )?open font LICENSE
    ufl           ubuntu          ubuntu font LICENSE
    ipa           ipa             ipa font LICENSE
    cern-ohl      cern            cern (?:open hardware LICENSE|ohl)
    tapr-ohl      tapr            tapr open hardware LICENSE
    solderpad     solderpad       solderpad (?:hardware )?LICENSE
    odbl          database,odbl   open database LICENSE|odbl
    odc-by        commons,odc     open data commons attribution|odc by
    pddl          dedication      public domain dedication and LICENSE
    cdla          agreement,cdla  community data LICENSE agreement|cdla (?:permissive|sharing)
    ogl           government      open government LICENSE
    opl-uk        parliament      open parliament LICENSE
    nlod          norwegian       norwegian LICENSE for open government data
    etalab        ouverte         licence ouverte
    dl-de         datenlizenz     datenlizenz deutschland
    fal           art             free art LICENSE|licence art libre
    opl           publication     open publication LICENSE
    open-game     game            open game LICENSE
    """,
)

# The three most common phrases. Every occurrence is reported, even inside a longer match.
CORE_PHRASES = _parse_signatures(
    0.8,
    """
    cc-by     cc        cc by
    gpl       general   general public license
    reserved  reserved  all rights reserved
    """,
)

# Rights statements that do not name a specific licence.
STATEMENTS = _parse_signatures(
    0.7,
    """
    reserved       vorbehalten    alle rechte vorbehalten
    reserved       réservés       tous droits réservés
    reserved       derechos       todos los derechos reservados
    reserved       direitos       todos os direitos reservados
    reserved       diritti        tutti i diritti (?:sono )?riservati
    reserved       voorbehouden   alle rechten voorbehouden
    reserved       zastrzeżone    wszelkie prawa zastrzeżone
    reserved       защищены       [вВ]се права защищены
    reserved       reproduced     no part of this [a-z]+ may be reproduced
    reserved       rewritten      may not be published broadcast rewritten or redistributed
    proprietary    proprietary    proprietary and confidential|confidential and proprietary
    proprietary    prohibited     unauthori[sz]ed (?:copying|reproduction)(?: [a-z]+){0,9} prohibited
    proprietary    agreement      end user LICENSE agreement
    non-commercial  only          for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
    research-only  research       for (?:academic )?research (?:use|purposes) only
    no-training    train,training  not be used (?:to train|for training) (?:ai|artificial|machine|language)
    no-training    mining         text and data mining (?:rights )?(?:are|is) (?:reserved|prohibited)
    crown-copyright  crown        crown copyright
    public-domain  domain         (?:released|placed|dedicated) (?:in|into|to) the public domain
    public-domain  domain         this (?:work|file|text|code|image) is in the public domain
    public-domain  gemeinfrei     ist gemeinfrei
    cc             commons        creative commons (?:LICENSE|lizenz)|licen(?:ce|cia) creative commons
    cc             reserved       some rights reserved
    copyright      copyright      copyright (?:c |© ?)?(?:19|20)[0-9]{2}
    """,
)

SIGNATURES = CLAUSES + VERSIONED_NAMES + NAMES + CORE_PHRASES + STATEMENTS
