year(date)::VARCHAR || lpad(month(date)::VARCHAR, 2, '0') || lpad(weekofyear(date)::VARCHAR, 2, '0')
