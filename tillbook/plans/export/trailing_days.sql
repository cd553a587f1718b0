SELECT device_id, DATE '2024-01-02' + unnest(range(30))::INT AS export_date FROM pos_devices
