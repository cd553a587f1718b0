SELECT * FROM pos_lines WHERE mtt_total <> 0
