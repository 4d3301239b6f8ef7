"""Texts with odd white space, scripts, case and length."""

# Made-up texts with odd white space, scripts, case and length.
ODD_TEXTS = [None, "", " ", "\n", "word", " word", "two  spaces", "tab\there", "a \nb\n\nc", "it's 5pm, isn't it?", "x" * 3000,
             "über straße ñandú 東京   end", "nul\0byte", "sep\x1carated \x1cwords", "<|endoftext|> as text", "word " * 5000,
             "trailing space ", "A\r\nB", "word"]
