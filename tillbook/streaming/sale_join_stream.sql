-- uses: valid_lines
SELECT device_id, ticket_id, date_creation, idx_element, article_id, gross, net, vat FROM valid_lines
