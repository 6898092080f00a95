SELECT (range % 24)::INT AS circhour, (range // 24 + 1)::INT AS circday FROM range(168)
