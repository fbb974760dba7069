FROM ${shipment_header_sheet}
