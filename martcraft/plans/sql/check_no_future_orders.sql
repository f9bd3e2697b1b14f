SELECT order_line_id, order_date FROM int_order_lines WHERE order_date > DATE '2026-07-02'
