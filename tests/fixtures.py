"""Known blocks and transactions: public chain data, plus one SegWit block
made up for the tests (well formed, but with no valid proof of work or
signatures)."""

GENESIS = "".join(
    """
0100000000000000000000000000000000000000000000000000000000000000000000003ba3edfd7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a29ab5f49ffff001d1dac2b7c
0101000000010000000000000000000000000000000000000000000000000000000000000000ffffffff
4d04ffff001d0104455468652054696d65732030332f4a616e2f32303039204368616e63656c6c6f72206f6e206272696e6b206f66207365636f6e64206261696c6f757420666f722062616e6b73ffffffff
0100f2052a01000000434104678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5fac00000000
""".split()
)

# A legacy transaction of block 170.
TX170 = "".join(
    """
0100000001c997a5e56e104102fa209c6a852dd90660a20b2d9c352423edce25857fcd370400000000
4847304402204e45e16932b8af514961a1d3a1a25fdf3f4f7732e9d624c6c61548ab5fb8cd410220181522ec8eca07de4860a4acdd12909d831cc56cbbac4622082221a8768d1d0901ffffffff
0200ca9a3b00000000434104ae1a62fe09c5f51b13905f07f06b99a2f7159b2225f374cd378d71302fa28414e7aab37397f554a7df5f142c21c1b7303b8a0626f1baded5c72a704f7e6cd84cac
00286bee0000000043410411db93e1dcdb8a016b49840f8c53bc1eb68a382e97b1482ecad7b148a6909a5cb2e0eaddfb84ccf9744464f82e160bfa9b8b64f9d4c03f999b8643f656b412a3ac00000000
""".split()
)

# Made up for the tests: a SegWit block whose parent is the genesis block.
SEGWIT = "".join(
    """
000000206fe28c0ab6f1b372c1a6a246ae63f74f931e8365e15a089c68d6190000000000486132cabb20ceeb27762c0792c8fa6bebe8e815f3243e2532473a8f36d4f16b007a495a4c86041bffffffff02
01000000010000000000000000000000000000000000000000000000000000000000000000ffffffff020101ffffffff0100f2052a010000001976a914751e76e8199196d454941c45d1b3a323f1433bd688ac00000000
02000000000103
fa74e152ae67571786b09f9ab86ed5992f9db8f07dcf08c40d15413462322698000000002c09300602010102010101210279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798feffffff
11111111111111111111111111111111111111111111111111111111111111110100000017160014751e76e8199196d454941c45d1b3a323f1433bd6ffffffff
22222222222222222222222222222222222222222222222222222222222222220200000000ffffffff
07e8030000000000001976a914751e76e8199196d454941c45d1b3a323f1433bd688ac
e8030000000000001976a914751e76e8199196d454941c45d1b3a323f1433bd688ac
d00700000000000023210279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798ac
b80b00000000000017a914bcfeb728b584253d5f3f70bcb780e9ef218a68f487
a00f000000000000160014751e76e8199196d454941c45d1b3a323f1433bd6
88130000000000002551210279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f8179851ae
0000000000000000046a026869
000209300602010102010101210279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798
0209300602010102010101210279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f8179864000000
""".split()
)

GENESIS_HASH = "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
SEGWIT_HASH = "1681c0adf89ec02452439f0c85fadec8c5f4d4d236d4e423ec3328c014b5e104"
MAGIC = "f9beb4d9"


def frame(block_hex: str) -> bytes:
    data = bytes.fromhex(block_hex)
    return bytes.fromhex(MAGIC) + len(data).to_bytes(4, "little") + data
