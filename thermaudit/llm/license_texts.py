"""Text of the licences themselves, as it stands in files that carry a licence in full.

Short licences are given whole. Of long ones there is a passage that every copy has and that other
licences and versions don't share: the grants, the definitions or the opening.
"""

BODIES = {
    (
        "grant of copyright license subject to the terms and conditions of this license each contributor hereby "
        "grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to "
        "reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the "
        "work and such derivative works in source or object form grant of patent license subject to the terms and "
        "conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no "
        "charge royalty free irrevocable except as stated in this section patent license to make have made use "
        "offer to sell sell import and otherwise transfer the work where such license applies only to those patent "
        "claims licensable by such contributor that are necessarily infringed by their contribution s alone or by "
        "combination of their contribution s with the work to which such contribution s was submitted if you "
        "institute patent litigation against any entity including a cross claim or counterclaim in a lawsuit "
        "alleging that the work or a contribution incorporated within the work constitutes direct or contributory "
        "patent infringement then any patent licenses granted to you under this license for that work shall "
        "terminate as of the date such litigation is filed"
    ): "apache-2",
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met 1 redistributions of source code must retain the above copyright "
        "notice this list of conditions and the following disclaimer 2 redistributions in binary form must "
        "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution this software is provided by the "
        "copyright holders and contributors as is and any express or implied warranties including but not limited "
        "to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no "
        "event shall the copyright holder or contributors be liable for any direct indirect incidental special "
        "exemplary or consequential damages including but not limited to procurement of substitute goods or "
        "services loss of use data or profits or business interruption however caused and on any theory of "
        "liability whether in contract strict liability or tort including negligence or otherwise arising in any "
        "way out of the use of this software even if advised of the possibility of such damage"
    ): "bsd-2-clause",
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met 1 redistributions of source code must retain the above copyright "
        "notice this list of conditions and the following disclaimer 2 redistributions in binary form must "
        "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution 3 neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission this software is provided by the copyright holders and "
        "contributors as is and any express or implied warranties including but not limited to the implied "
        "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall the "
        "copyright holder or contributors be liable for any direct indirect incidental special exemplary or "
        "consequential damages including but not limited to procurement of substitute goods or services loss of "
        "use data or profits or business interruption however caused and on any theory of liability whether in "
        "contract strict liability or tort including negligence or otherwise arising in any way out of the use of "
        "this software even if advised of the possibility of such damage"
    ): "bsd-3-clause",
    (
        "this license refers to version 3 of the gnu general public license copyright also means copyright like "
        "laws that apply to other kinds of works such as semiconductor masks the program refers to any "
        "copyrightable work licensed under this license each licensee is addressed as you licensees and recipients "
        "may be individuals or organizations to modify a work means to copy from or adapt all or part of the work "
        "in a fashion requiring copyright permission other than the making of an exact copy the resulting work is "
        "called a modified version of the earlier work or a work based on the earlier work a covered work means "
        "either the unmodified program or a work based on the program to propagate a work means to do anything "
        "with it that without permission would make you directly or secondarily liable for infringement under "
        "applicable copyright law except executing it on a computer or modifying a private copy propagation "
        "includes copying distribution with or without modification making available to the public and in some "
        "countries other activities as well to convey a work means any kind of propagation that enables other "
        "parties to make or receive copies mere interaction with a user through a computer network with no "
        "transfer of a copy is not conveying an interactive user interface displays appropriate legal notices to "
        "the extent that it includes a convenient and prominently visible feature that 1 displays an appropriate "
        "copyright notice and 2 tells the user that there is no warranty for the work except to the extent that "
        "warranties are provided that licensees may convey the work under this license and how to view a copy of "
        "this license if the interface presents a list of user commands or options such as a menu a prominent item "
        "in the list meets this criterion"
    ): "gpl-3",
    (
        "this license refers to version 3 of the gnu affero general public license copyright also means copyright "
        "like laws that apply to other kinds of works such as semiconductor masks the program refers to any "
        "copyrightable work licensed under this license each licensee is addressed as you licensees and recipients "
        "may be individuals or organizations to modify a work means to copy from or adapt all or part of the work "
        "in a fashion requiring copyright permission other than the making of an exact copy the resulting work is "
        "called a modified version of the earlier work or a work based on the earlier work a covered work means "
        "either the unmodified program or a work based on the program to propagate a work means to do anything "
        "with it that without permission would make you directly or secondarily liable for infringement under "
        "applicable copyright law except executing it on a computer or modifying a private copy propagation "
        "includes copying distribution with or without modification making available to the public and in some "
        "countries other activities as well to convey a work means any kind of propagation that enables other "
        "parties to make or receive copies mere interaction with a user through a computer network with no "
        "transfer of a copy is not conveying an interactive user interface displays appropriate legal notices to "
        "the extent that it includes a convenient and prominently visible feature that 1 displays an appropriate "
        "copyright notice and 2 tells the user that there is no warranty for the work except to the extent that "
        "warranties are provided that licensees may convey the work under this license and how to view a copy of "
        "this license if the interface presents a list of user commands or options such as a menu a prominent item "
        "in the list meets this criterion"
    ): "agpl-3",
    (
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 "
        "of the gnu general public license supplemented by the additional permissions listed below 0 additional "
        "definitions as used herein this license refers to version 3 of the gnu lesser general public license and "
        "the gnu gpl refers to version 3 of the gnu general public license the library refers to a covered work "
        "governed by this license other than an application or a combined work as defined below an application is "
        "any work that makes use of an interface provided by the library but which is not otherwise based on the "
        "library defining a subclass of a class defined by the library is deemed a mode of using an interface "
        "provided by the library a combined work is a work produced by combining or linking an application with "
        "the library the particular version of the library with which the combined work was made is also called "
        "the linked version"
    ): "lgpl-3",
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including without "
        "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
        "software and to permit persons to whom the software is furnished to do so subject to the following "
        "conditions the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software the software is provided as is without warranty of any kind express "
        "or implied including but not limited to the warranties of merchantability fitness for a particular "
        "purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim "
        "damages or other liability whether in an action of contract tort or otherwise arising from out of or in "
        "connection with the software or the use or other dealings in the software"
    ): "mit",
    (
        "each contributor hereby grants you a world wide royalty free non exclusive license a under intellectual "
        "property rights other than patent or trademark licensable by such contributor to use reproduce make "
        "available modify display perform distribute and otherwise exploit its contributions either on an "
        "unmodified basis with modifications or as part of a larger work and b under patent claims of such "
        "contributor to make use sell offer for sale have made import and otherwise transfer either its "
        "contributions or its contributor version 2 2 effective date the licenses granted in section 2 1 with "
        "respect to any contribution become effective for each contribution on the date the contributor first "
        "distributes such contribution"
    ): "mpl-2",
    (
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code "
        "form or as a compiled binary for any purpose commercial or non commercial and by any means in "
        "jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all "
        "copyright interest in the software to the public domain we make this dedication for the benefit of the "
        "public at large and to the detriment of our heirs and successors we intend this dedication to be an overt "
        "act of relinquishment in perpetuity of all present and future rights to this software under copyright law"
    ): "unlicense",
    (
        "by exercising the licensed rights defined below you accept and agree to be bound by the terms and "
        "conditions of this creative commons attribution 4 0 international public license public license to the "
        "extent this public license may be interpreted as a contract you are granted the licensed rights in "
        "consideration of your acceptance of these terms and conditions and the licensor grants you such rights in "
        "consideration of benefits the licensor receives from making the licensed material available under these "
        "terms and conditions"
    ): "cc-by",
    (
        "by exercising the licensed rights defined below you accept and agree to be bound by the terms and "
        "conditions of this creative commons attribution noncommercial 4 0 international public license public "
        "license to the extent this public license may be interpreted as a contract you are granted the licensed "
        "rights in consideration of your acceptance of these terms and conditions and the licensor grants you such "
        "rights in consideration of benefits the licensor receives from making the licensed material available "
        "under these terms and conditions"
    ): "cc-by-nc",
    (
        "by exercising the licensed rights defined below you accept and agree to be bound by the terms and "
        "conditions of this creative commons attribution sharealike 4 0 international public license public "
        "license to the extent this public license may be interpreted as a contract you are granted the licensed "
        "rights in consideration of your acceptance of these terms and conditions and the licensor grants you such "
        "rights in consideration of benefits the licensor receives from making the licensed material available "
        "under these terms and conditions"
    ): "cc-by-sa",
}
