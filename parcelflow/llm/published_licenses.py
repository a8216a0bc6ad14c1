"""Published licence texts by SPDX identifier.

Each row has the first words, the length and the SHA-256 digest of a text's
canonical form (``licenses.described``). Long licences stand here twice: as the
whole published file, and as their terms without head and appendix, which are
often left out or changed. BSD texts differ in whom they name.
"""

PUBLISHED = [
    ("Apache-2.0", "apache license version 2 0 january 2004 http", 9882, "e87dea5078ce2faaea46d3475af18d30a5c0ac0f09425b60b3e0c6569f72f8d2"),
    ("Apache-2.0", "terms and conditions for use reproduction and distribution", 8769, "c876a853e3837603a39d56da29306b74786b34411bf636ce5072eb840e764cab"),
    ("Artistic-1.0-Perl", "the artistic license preamble the intent of this", 5825, "a4ded8988ccbb4ad5cd1c456fb05c8c715750b157280d90781e42881f018301b"),
    ("Artistic-1.0-Perl", "the artistic license preamble the intent of this", 5833, "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms", 1171, "7a55e02f0fce2b976ecd4dfd4a9401b03732fb9cc7efb50edb514cf38bee0b6d"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms", 1192, "7be8178e4e9d0dea6ff4b04bd52bd086d7ea8386a5a6e09760df916bae5d42d2"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms", 1193, "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms", 1197, "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30"),
    ("BSD-3-Clause", "all rights reserved redistribution and use in source", 1381, "3d151449461c0c776e892a4dc41cac0d251eb00c9fc49d2d48802d9bed818fe9"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1332, "b6093f80a67d752fa17301d7c8f20fe906e6f11169f3a64f9a5816d148eb738f"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1338, "2505e5adfd04bbe2ff8b714a063b57e2105f5de059205f96fcbaebf7d9b3d42a"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1358, "21eb2a52dfbd42f21c65ca1f7c948d4d38fcaf90a2b42589c8954ca65d84a219"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1361, "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1365, "6b6f61212471dad664814ef5c27a6537e3680d0ed0f134cca1988fcc7e14bb68"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1366, "15f57ceac50496fc4b9d7b36a66f4d5cfd98ed43eaa713f737dff3aa3a2b2ff1"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1366, "d4420b6f18eb3efb7d971aa3c7f3451432912cd03027dbb09b7ceb9fbb1be411"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1367, "5a63eb9870eabb5a58922969534295bc9439f293d2c0e0b27b32c335e3fec21d"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1369, "526279aa5ce65fb23ffd45ae5430abc95af7bd6118ff94cc2842185ce6aa2c02"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1369, "cb1ce31a60c2422f9056e5e23bf9a1050675efd17869be56cd2d7c07685d30d7"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1370, "bb9673c5222873ae20b44ed8adee0126945a8168f2e943b5cf751ffd142f5f76"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1371, "2807922f1de9699a4029089f01aa42ef22abb02afc0f5b1286d14dc73ea00d01"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1373, "8ea8b8d56b60a1c8c3272bd44402057aa62f99b6d36d425e8659eed020e2f756"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1376, "a06df82de55c78a283b2dd81105c51f24a3899ddd8e49a08a15b8e55885a36b2"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1377, "9571a4bcffc19a829f55bd46047cb5279e7a9e08aa1b47b88ee84f3d0ab912cc"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1377, "f27a77cfff56517aa170b0be7f95b5386537c6735033ad1c64c978a360cb61c1"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1378, "be2b5dbf8efd5b1ed74db5df4770cf0ff8f716c2d0da8887bb98660507f1e7f5"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1379, "b6ab7953b6c80a72261014244324a70663f1807fa212f52461b24c95eb16b4a9"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1379, "c96b2ec5212ee8f35fc5645f0a96b13c49368bb0fe475bbf19b0e8eedc273fca"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1380, "53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1381, "4d947ae8b944755f2e998135f7b3c307d065b603b80ad95a4261341560021b70"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1385, "d538440b0fccdfebdf1b0a718c7561f05c9c8f938238a8082382911b063d2e91"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1386, "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1393, "f15a144d9abe2c7fd168fcdab693f5902b974d8636cdf7d39150c4d4b7ffd32b"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1397, "0af6267f495661a9c4f72f474602031f4e40485e3f4d0ab8e79bb5cc1c3f507f"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1402, "83ce47347b933dfe32499fca907738963346b8f08de566a284598ddeea703771"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1415, "271b7f79f788a9f31664f3cd9e12d4a67e38f1d1d69bf681a0d84b9a6ed092e0"),
    ("BSD-4-Clause", "redistribution and use in source and binary forms", 1680, "b720fa9ae0fc71174e54beffcb98ddc195b76137dd765c157ed77a531aec4c75"),
    ("CC0-1.0", "creative commons legal code cc0 1 0 universal", 6692, "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GFDL-1.2", "0 preamble the purpose of this license is", 18160, "da4c85448f47d22603d951c573ac545a667904a5f6eab0104964d422566c7ed2"),
    ("GFDL-1.2", "gnu free documentation license version 1 2 november", 19583, "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60"),
    ("GFDL-1.3", "0 preamble the purpose of this license is", 20609, "9d27dae91f6c40d749f5e00be39ca4608eea6c611c511e54f0fdffad151bd366"),
    ("GFDL-1.3", "gnu free documentation license version 1 3 3", 21995, "0dfb32db4ae0cecc066ece6977f09e1cdad06a78193ae27815066694a62934eb"),
    ("GPL-1.0", "gnu general public license version 1 february 1989", 11765, "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224"),
    ("GPL-1.0", "terms and conditions for copying distribution and modification", 7190, "e8bdee5ef68d911d661ebac90f4d89b6f1484a1a1daf13cec17d578cfd91a2ad"),
    ("GPL-2.0", "gnu general public license version 2 june 1991", 17117, "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    ("GPL-2.0", "terms and conditions for copying distribution and modification", 11765, "a0526787bd7a8c417203fbfa9fe02406e36ff03f29920a78805615fbd5162831"),
    ("GPL-3.0", "gnu general public license version 3 29 june", 33406, "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a"),
    ("GPL-3.0", "terms and conditions 0 definitions this license refers", 27577, "fd4c66a907c7b6f7fecae7eee705e740e20bc16364efaa6a30bb171995b97dbc"),
    ("LGPL-2.0", "gnu library general public license version 2 june", 24130, "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908"),
    ("LGPL-2.0", "terms and conditions for copying distribution and modification", 17150, "7f85bf632315e5d1c4b3f5f8d5eeeb8c4643efd715a16eecb5b2e6b354be750c"),
    ("LGPL-2.1", "gnu lesser general public license version 2 1", 25217, "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-2.1", "terms and conditions for copying distribution and modification", 17613, "54cd0bf6ccd7c9931df9069059dd8053edc06d641c520cd8e8ddccb6423d41b3"),
    ("LGPL-3.0", "gnu lesser general public license version 3 29", 7104, "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("LGPL-3.0", "this version of the gnu lesser general public", 6930, "3c109b32fc12cedb18f514c338498353cbbafbc7ad3aa3aed8c864396943f25a"),
    ("MPL-1.1", "1 definitions 1 0 1 commercial use means", 20977, "4fbf4b1f3d8cf5d05e627fcb1b0dded60f72dbb2e5c2bc5bb929a8db71982f2d"),
    ("MPL-1.1", "mozilla public license version 1 1 1 definitions", 22467, "a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b"),
    ("MPL-2.0", "1 definitions 1 1 contributor means each individual", 13626, "8f27174c93cb7f68399e5e71af858fdef9c2151b9de96b0dd9bab40a165711b3"),
    ("MPL-2.0", "mozilla public license version 2 0 1 definitions", 14341, "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a"),
]
