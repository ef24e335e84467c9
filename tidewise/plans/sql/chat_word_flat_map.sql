SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word, ts FROM chat_lines
