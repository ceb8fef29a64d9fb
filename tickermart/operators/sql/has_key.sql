(date IS NOT NULL AND volume IS NOT NULL AND name IS NOT NULL)
