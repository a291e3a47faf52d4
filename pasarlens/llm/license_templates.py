"""Texts by which licences are recognised.

Each licence has the notices that name it, its usual header in source files and
the paragraphs of its own text that tell it from the others. Paragraphs that
several licences share word for word are left out, since they would name the
wrong one.
"""

LICENSE_TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
        "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
        "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
        "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR "
        "ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
        "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
        "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
        "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF "
        "ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
        "implied. See the License for the specific language governing permissions and limitations under the "
        "License.",
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
        "Sections 1 through 9 of this document.",
        "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby "
        "grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright "
        "license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
        "distribute the Work and such Derivative Works in Source or Object form.",
        "Grant of Patent License. Subject to the terms and conditions of this License, each Contributor hereby "
        "grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable (except as "
        "stated in this section) patent license to make, have made, use, offer to sell, sell, import, and "
        "otherwise transfer the Work, where such license applies only to those patent claims licensable by such "
        "Contributor that are necessarily infringed by their Contribution(s) alone or by combination of their "
        "Contribution(s) with the Work to which such Contribution(s) was submitted. If You institute patent "
        "litigation against any entity (including a cross-claim or counterclaim in a lawsuit) alleging that the "
        "Work or a Contribution incorporated within the Work constitutes direct or contributory patent "
        "infringement, then any patent licenses granted to You under this License for that Work shall terminate as "
        "of the date such litigation is filed.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License version 2 as published by the Free Software Foundation.",
        "The licenses for most software are designed to take away your freedom to share and change it. By "
        "contrast, the GNU General Public License is intended to guarantee your freedom to share and change free "
        "software--to make sure the software is free for all its users. This General Public License applies to "
        "most of the Free Software Foundation's software and to any other program whose authors commit to using "
        "it. (Some other Free Software Foundation software is covered by the GNU Lesser General Public License "
        "instead.) You can apply it to your programs, too.",
        "This License applies to any program or other work which contains a notice placed by the copyright holder "
        "saying it may be distributed under the terms of this General Public License. The \"Program\", below, "
        "refers to any such program or work, and a \"work based on the Program\" means either the Program or any "
        "derivative work under copyright law: that is to say, a work containing the Program or a portion of it, "
        "either verbatim or with modifications and/or translated into another language. (Hereinafter, translation "
        "is included without limitation in the term \"modification\".) Each licensee is addressed as \"you\".",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "The licenses for most software and other practical works are designed to take away your freedom to share "
        "and change the works. By contrast, the GNU General Public License is intended to guarantee your freedom "
        "to share and change all versions of a program--to make sure it remains free software for all its users. "
        "We, the Free Software Foundation, use the GNU General Public License for most of our software; it applies "
        "also to any other work released this way by its authors. You can apply it to your programs, too.",
        "\"This License\" refers to version 3 of the GNU General Public License.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
        "\"This License\" refers to version 3 of the GNU Affero General Public License.",
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version "
        "must prominently offer all users interacting with it remotely through a computer network (if your version "
        "supports such interaction) an opportunity to receive the Corresponding Source of your version by "
        "providing access to the Corresponding Source from a network server at no charge, through some standard or "
        "customary means of facilitating copying of software.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
        "or (at your option) any later version.",
        "This license, the Lesser General Public License, applies to some specially designated software "
        "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it. "
        "You can use it too, but we suggest you first think carefully about whether this license or the ordinary "
        "General Public License is the better strategy to use in any particular case, based on the explanations "
        "below.",
        "This License Agreement applies to any software library or other program which contains a notice placed by "
        "the copyright holder or other authorized party saying it may be distributed under the terms of this "
        "Lesser General Public License (also called \"this License\"). Each licensee is addressed as \"you\".",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
        "of the GNU General Public License, supplemented by the additional permissions listed below.",
        "As used herein, \"this License\" refers to version 3 of the GNU Lesser General Public License, and the "
        "\"GNU GPL\" refers to version 3 of the GNU General Public License.",
        "A \"Combined Work\" is a work produced by combining or linking an Application with the Library. The "
        "particular version of the Library with which the Combined Work was made is also called the \"Linked "
        "Version\".",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Covered Software means Source Code Form to which the initial Contributor has attached the notice in "
        "Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in "
        "each case including portions thereof.",
        "All distribution of Covered Software in Source Code Form, including any Modifications that You create or "
        "to which You contribute, must be under the terms of this License. You must inform recipients that the "
        "Source Code Form of the Covered Software is governed by the terms of this License, and how they can "
        "obtain a copy of this License. You may not attempt to alter or restrict the recipients' rights in the "
        "Source Code Form.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and "
        "all copyright interest in the software to the public domain. We make this dedication for the benefit of "
        "the public at large and to the detriment of our heirs and successors. We intend this dedication to be an "
        "overt act of relinquishment in perpetuity of all present and future rights to this software under "
        "copyright law.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work.",
        "Licensed under CC0 1.0.",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
        "Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an "
        "original work of authorship and/or a database (each, a \"Work\").",
        "For these and/or other purposes and motivations, and without any expectation of additional consideration "
        "or compensation, the person associating CC0 with a Work (the \"Affirmer\"), to the extent that he or she "
        "is an owner of Copyright and Related Rights in the Work, voluntarily elects to apply CC0 to the Work and "
        "publicly distribute the Work under its terms, with knowledge of his or her Copyright and Related Rights "
        "in the Work and the meaning and intended legal effect of CC0 on those rights.",
        "Waiver. To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby "
        "overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
        "Affirmer's Copyright and Related Rights and associated claims and causes of action, whether now known or "
        "unknown (including existing as well as future claims and causes of action), in the Work (i) in all "
        "territories worldwide, (ii) for the maximum duration provided by applicable law or treaty (including "
        "future time extensions), (iii) in any current or future medium and for any number of copies, and (iv) for "
        "any purpose whatsoever, including without limitation commercial, advertising or promotional purposes (the "
        "\"Waiver\"). Affirmer makes the Waiver for the benefit of each member of the public at large and to the "
        "detriment of Affirmer's heirs and successors, fully intending that such Waiver shall not be subject to "
        "revocation, rescission, cancellation, termination, or any other legal or equitable action to disrupt the "
        "quiet enjoyment of the Work by the public as contemplated by Affirmer's express Statement of Purpose.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of "
        "this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons, PO "
        "Box 1866, Mountain View, CA 94042, USA.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        "conditions of this Creative Commons Attribution 4.0 International Public License (\"Public License\"). To "
        "the extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in "
        "consideration of Your acceptance of these terms and conditions, and the Licensor grants You such rights "
        "in consideration of benefits the Licensor receives from making the Licensed Material available under "
        "these terms and conditions.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To "
        "view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/ or send a letter to "
        "Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        "conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License (\"Public "
        "License\"). To the extent this Public License may be interpreted as a contract, You are granted the "
        "Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor "
        "grants You such rights in consideration of benefits the Licensor receives from making the Licensed "
        "Material available under these terms and conditions.",
        "In addition to the conditions in Section 3(a), if You Share Adapted Material You produce, the following "
        "conditions also apply. The Adapter's License You apply must be a Creative Commons license with the same "
        "License Elements, this version or later, or a BY-SA Compatible License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To "
        "view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/ or send a letter to "
        "Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        "conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License (\"Public "
        "License\"). To the extent this Public License may be interpreted as a contract, You are granted the "
        "Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor "
        "grants You such rights in consideration of benefits the Licensor receives from making the Licensed "
        "Material available under these terms and conditions.",
        "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary "
        "compensation. For purposes of this Public License, the exchange of the Licensed Material for other "
        "material subject to Copyright and Similar Rights by digital file-sharing or similar means is "
        "NonCommercial provided there is no payment of monetary compensation in connection with the exchange.",
    ],
}
